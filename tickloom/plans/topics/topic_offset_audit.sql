WITH both_topics AS (SELECT 'ticks' AS topic, * FROM tick_messages UNION ALL SELECT 'metrics', * FROM metric_messages),
ordered AS (
    SELECT *,
        epoch_us(max(ts) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)) - epoch_us(ts) AS delay,
        row_number() OVER (PARTITION BY topic, partition_no, ts, payload ORDER BY offset_no) AS copy_no
    FROM both_topics
)
SELECT topic, partition_no, count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets, count(*) FILTER (delay > 0) AS late,
    max(delay) / 1e6 AS max_late_seconds, count(*) FILTER (copy_no > 1) AS resent
FROM ordered
GROUP BY ALL
