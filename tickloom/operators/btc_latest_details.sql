-- uses: btc_valid_details
SELECT *, min(fetched_at) OVER (PARTITION BY txid) AS first_seen
FROM btc_valid_details
QUALIFY row_number() OVER (PARTITION BY txid ORDER BY fetched_at DESC, response_id DESC) = 1
