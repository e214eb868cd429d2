-- uses: btc_latest_details
WITH inputs AS (SELECT txid, generate_subscripts(vin, 1) - 1 AS idx, unnest(vin) AS spend FROM btc_latest_details),
entries AS (
    SELECT txid, 'in' AS side, idx, spend -> 'prevout' AS output, spend FROM inputs
    UNION ALL SELECT txid, 'out', generate_subscripts(vout, 1) - 1, unnest(vout), NULL FROM btc_latest_details
)
SELECT txid, side, idx::INT AS idx, (output -> 'value')::BIGINT AS value, output ->> 'scriptpubkey_address' AS address,
    output ->> 'scriptpubkey_type' AS script_type, spend ->> 'txid' AS spent_txid, (spend -> 'vout')::BIGINT AS spent_idx,
    (spend -> 'sequence')::BIGINT AS sequence_no, spend ->> '$.witness[*]' AS witness
FROM entries
