-- uses: btc_readable_lists
WITH elements AS (
    SELECT *, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS element FROM btc_readable_lists
),
checked AS (
    SELECT *, CASE WHEN json_type(element, '$.txid') = 'VARCHAR' AND list_bool_and([
        (json_type(element, path) IN ('UBIGINT', 'BIGINT') AND try_cast(element ->> path AS BIGINT) IS NOT NULL) IS TRUE
        FOR path IN ['$.fee', '$.vsize', '$.value']
    ]) THEN element END AS entry
    FROM elements
)
SELECT response_id, pos, fetched_at, entry IS NOT NULL AS valid, entry ->> 'txid' AS txid,
    (entry -> 'fee')::BIGINT AS fee, (entry -> 'vsize')::BIGINT AS vsize, (entry -> 'value')::BIGINT AS value
FROM checked
