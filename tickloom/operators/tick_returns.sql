-- uses: tick_prices
SELECT partition_no, offset_no, ts, asset, price / ref_price - 1 AS performance
FROM tick_prices
WHERE price > 0 AND ref_price > 0
