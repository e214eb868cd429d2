-- uses: tick_prices
SELECT date_trunc('minute', ts) AS window_start, count(DISTINCT (partition_no, offset_no)) AS ticks,
    coalesce(sum(price), 0) AS total_usd
FROM tick_prices
GROUP BY ALL
