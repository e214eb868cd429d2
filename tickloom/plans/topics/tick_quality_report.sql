-- uses: tick_prices
WITH ticks AS (
    SELECT partition_no, offset_no, ts, readable, count(price + ref_price) AS priced FROM tick_prices GROUP BY ALL
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS messages, count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND priced = 0) AS no_asset, count(*) FILTER (priced = 1) AS one_asset,
    count(*) FILTER (priced = 2) AS both_assets
FROM ticks
GROUP BY ALL
