-- uses: basket_total
SELECT partition_no, date_trunc('hour', ts) AS hour_start, count(*) AS ticks, sum(total_usd::DOUBLE) AS total_usd
FROM basket_total JOIN tick_messages USING (partition_no, offset_no)
GROUP BY ALL
