SELECT partition_no, min(offset_no) AS offset_no, ts, count(*) AS copies
FROM tick_messages
GROUP BY partition_no, ts, payload
