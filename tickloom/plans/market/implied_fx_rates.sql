-- uses: hourly_closes
SELECT o.currency, hour_start, count(*) AS assets, median(o.close / u.close) AS rate,
    min(o.close / u.close) AS min_rate, max(o.close / u.close) AS max_rate
FROM hourly_closes o JOIN hourly_closes u USING (asset, hour_start)
WHERE u.currency = 'usd' AND o.currency <> 'usd'
GROUP BY ALL
