-- uses: distinct_log
SELECT instance, count(*) FILTER (stage = 'send' AND ok) AS messages_sent_total,
    count(*) FILTER (stage = 'send' AND NOT ok) AS errors_sending_total
FROM distinct_log
GROUP BY ALL
