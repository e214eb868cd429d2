-- uses: btc_verdicts
WITH docs AS (
    SELECT r.*, try_cast(body AS JSON) AS doc
    FROM btc_tx_responses r SEMI JOIN btc_verdicts v ON v.response_id = r.response_id AND v.verdict = 'valid'
)
SELECT txid, response_id, fetched_at,
    (doc -> 'version')::BIGINT AS version, (doc -> 'locktime')::BIGINT AS locktime, (doc -> 'size')::BIGINT AS size,
    (doc -> 'weight')::BIGINT AS weight, (doc -> 'fee')::BIGINT AS fee,
    (doc -> '$.status.confirmed')::BOOLEAN AS confirmed, (doc -> '$.status.block_height')::BIGINT AS block_height,
    (doc -> '$.status.block_time')::BIGINT AS block_time, doc ->> '$.status.block_hash' AS block_hash,
    doc -> '$.vin[*]' AS vin, doc -> '$.vout[*]' AS vout
FROM docs
