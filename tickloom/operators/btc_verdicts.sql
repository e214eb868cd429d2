WITH docs AS (SELECT *, try_cast(body AS JSON) AS doc FROM btc_tx_responses),
inputs AS (SELECT response_id, unnest(doc -> '$.vin[*]') AS node FROM docs),
nodes AS (
    SELECT response_id, 'transaction' AS shape, doc AS node FROM docs
    UNION ALL SELECT response_id, 'status', doc -> 'status' FROM docs
    UNION ALL SELECT response_id, 'output', unnest(doc -> '$.vout[*]') FROM docs
    UNION ALL SELECT response_id, 'input', node FROM inputs
    UNION ALL SELECT response_id, 'output', node -> 'prevout' FROM inputs
    UNION ALL SELECT response_id, 'witness', unnest(node -> '$.witness[*]') FROM inputs
),
rules AS (
    SELECT shape, unnest(paths) AS path, allowed
    FROM (VALUES
        ('transaction', ['$.txid'], ['VARCHAR']),
        ('transaction', ['$.version', '$.locktime', '$.size', '$.weight', '$.fee'], ['BIGINT']),
        ('transaction', ['$.vin', '$.vout'], ['ARRAY']),
        ('status', ['$.confirmed'], ['BOOLEAN']),
        ('status', ['$.block_height', '$.block_time'], ['BIGINT', 'NULL', 'ABSENT']),
        ('status', ['$.block_hash'], ['VARCHAR', 'NULL', 'ABSENT']),
        ('input', ['$.txid', '$.scriptsig', '$.scriptsig_asm'], ['VARCHAR']),
        ('input', ['$.vout', '$.sequence'], ['BIGINT']),
        ('input', ['$.is_coinbase'], ['BOOLEAN']),
        ('input', ['$.witness'], ['ARRAY', 'ABSENT']),
        ('witness', ['$'], ['VARCHAR']),
        ('output', ['$.value'], ['BIGINT']),
        ('output', ['$.scriptpubkey', '$.scriptpubkey_asm', '$.scriptpubkey_type'], ['VARCHAR']),
        ('output', ['$.scriptpubkey_address'], ['VARCHAR', 'NULL', 'ABSENT'])
    ) AS t(shape, paths, allowed)
),
broken AS (
    SELECT response_id
    FROM nodes JOIN rules USING (shape)
    WHERE NOT list_contains(allowed, CASE
        WHEN json_type(node, path) = 'UBIGINT' AND try_cast(node ->> path AS BIGINT) IS NOT NULL THEN 'BIGINT'
        ELSE coalesce(json_type(node, path), 'ABSENT')
    END)
)
SELECT response_id, txid, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'http'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
    WHEN response_id IN (FROM broken) THEN 'schema'
    ELSE 'valid'
END AS verdict
FROM docs
