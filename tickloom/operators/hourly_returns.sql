-- uses: hourly_closes
SELECT c.asset, c.currency, c.hour_start, ln(c.close / p.close) AS log_return
FROM hourly_closes c
JOIN hourly_closes p ON p.asset = c.asset AND p.currency = c.currency AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
