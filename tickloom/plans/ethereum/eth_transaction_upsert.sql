-- uses: eth_lowered_sightings
SELECT txid, method, blockno, amount, value_usd, fee, from_id, to_id,
    min(fetched_at) OVER (PARTITION BY txid) AS first_seen, fetched_at AS last_seen
FROM eth_lowered_sightings
QUALIFY row_number() OVER (PARTITION BY txid ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
