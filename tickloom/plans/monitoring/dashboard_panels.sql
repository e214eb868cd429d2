-- uses: settled_samples
SELECT panel, s.*
FROM settled_samples s
JOIN (VALUES
    ('performance', 'btc_performance', 30), ('performance', 'eth_performance', 30),
    ('growth', 'btc_growth', 30), ('growth', 'eth_growth', 30), ('diff', 'btc_diff', 30), ('diff', 'eth_diff', 30),
    ('result', 'total_usd', 5), ('errors', 'errors_sending_total', 30), ('sent', 'messages_sent_total', 30),
    ('scrape', 'scrape_duration_seconds', 30)
) AS panels(panel, metric, span) USING (metric)
WHERE ts >= (SELECT max(ts) FROM metric_samples) - to_minutes(span)
