-- uses: tick_prices
SELECT partition_no, offset_no, asset, ts, price, ref_price, price - ref_price AS diff,
    price / nullif(ref_price, 0) - 1 AS performance, pow(price / nullif(ref_price, 0), 1 / 24) - 1 AS growth,
    sum(coalesce(price, 0)) OVER (PARTITION BY partition_no, offset_no) AS total_usd
FROM tick_prices
