-- uses: btc_summaries, btc_valid_details
WITH missing AS (
    SELECT txid, count(*) AS listings, min(fetched_at) AS first_listed_at
    FROM btc_summaries ANTI JOIN btc_valid_details USING (txid)
    GROUP BY ALL
)
SELECT m.*, count(response_id) AS attempts, max(fetched_at) AS last_attempt_at,
    last(http_status ORDER BY fetched_at, response_id) AS last_status
FROM missing m LEFT JOIN btc_tx_responses USING (txid)
GROUP BY ALL
