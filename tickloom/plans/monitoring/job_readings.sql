-- uses: running_counters, stream_window_totals, decode_metrics
SELECT job, instance, metric, ts, [seq] AS tie, sample_value
FROM metric_samples
WHERE job = 'kafka' AND sample_value IS NOT NULL
UNION ALL SELECT 'crypto_producer', instance, 'messages_sent_total', ts, [seq], messages_sent_total FROM running_counters
UNION ALL SELECT 'crypto_producer', instance, 'errors_sending_total', ts, [seq], errors_sending_total FROM running_counters
UNION ALL
SELECT 'spark_consumer', 'main', 'total_usd', window_start + INTERVAL 1 MINUTE, [], total_usd FROM stream_window_totals
UNION ALL
SELECT 'processed_data_consumer', 'main', metric, ts, [partition_no, offset_no], sample_value FROM decode_metrics
