-- uses: collect_metric_store
WITH store AS (
    SELECT job, instance, metric, sample_ts AS ts, sample_value, epoch(max(sample_ts) OVER () - sample_ts) AS age
    FROM collect_metric_store
)
SELECT view, job, instance, metric, ts, sample_value
FROM store
JOIN (VALUES
    ('performance', 'btc_performance', 30), ('performance', 'eth_performance', 30),
    ('growth', 'btc_growth', 30), ('growth', 'eth_growth', 30), ('diff', 'btc_diff', 30), ('diff', 'eth_diff', 30),
    ('result', 'total_usd', 5), ('errors', 'errors_sending_total', 30), ('sent', 'messages_sent_total', 30),
    ('scrape', 'scrape_duration_seconds', 30)
) AS panels(view, metric, span) USING (metric)
WHERE age <= 60 * span
UNION ALL BY NAME
SELECT 'current' AS view, job, instance, metric, max(ts) AS ts, arg_max(sample_value, ts) AS sample_value,
    min(age) >= 300 AS stale
FROM store
GROUP BY ALL
UNION ALL BY NAME
SELECT view, job, instance, metric, to_timestamp(epoch_us(store.ts) // 1000000 // step * step) AS ts,
    arg_max(sample_value, store.ts) AS sample_value, count(*) AS samples, min(sample_value) AS min_value,
    max(sample_value) AS max_value, sum(sample_value) AS sum_value
FROM store, (VALUES ('five_minutes', 300), ('hour', 3600)) AS steps(view, step)
WHERE isfinite(sample_value)
GROUP BY ALL
