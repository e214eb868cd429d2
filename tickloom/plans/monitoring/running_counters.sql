-- uses: distinct_log
SELECT seq, instance, ts, count(*) FILTER (ok) OVER w AS messages_sent_total,
    count(*) FILTER (NOT ok) OVER w AS errors_sending_total
FROM distinct_log
WHERE stage = 'send'
WINDOW w AS (PARTITION BY instance ORDER BY ts, seq)
