-- uses: btc_valid_details, btc_latest_details
WITH earliest AS (
    SELECT * FROM btc_valid_details QUALIFY row_number() OVER (PARTITION BY txid ORDER BY fetched_at, response_id) = 1
)
SELECT txid, first_seen, CASE WHEN e.weight > 0 THEN e.fee / ((e.weight + 3) // 4) END AS fee_rate, l.confirmed,
    CASE WHEN l.confirmed THEN l.block_height END AS block_height,
    CASE WHEN l.confirmed THEN l.block_time - epoch_us(first_seen) // 1000000 END AS wait_seconds
FROM earliest e JOIN btc_latest_details l USING (txid)
WHERE NOT e.confirmed
