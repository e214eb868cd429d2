SELECT topic, partition_no, offset_no, ts, ts::DATE AS day, octet_length(payload) AS payload_bytes,
    sha256(payload) AS payload_sha256
FROM (SELECT 'ticks' AS topic, * FROM tick_messages UNION ALL SELECT 'metrics', * FROM metric_messages)
