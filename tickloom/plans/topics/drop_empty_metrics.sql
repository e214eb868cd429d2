-- uses: price_diff, price_performance, price_growth
WITH changes AS (SELECT * FROM price_diff NATURAL JOIN price_performance NATURAL JOIN price_growth)
SELECT partition_no, offset_no, ts, b.diff AS btc_diff, b.performance AS btc_performance, b.growth AS btc_growth,
    e.diff AS eth_diff, e.performance AS eth_performance, e.growth AS eth_growth
FROM tick_messages JOIN changes b USING (partition_no, offset_no) JOIN changes e USING (partition_no, offset_no)
WHERE b.asset = 'bitcoin' AND e.asset = 'ethereum' AND coalesce(b.diff, e.diff) IS NOT NULL
