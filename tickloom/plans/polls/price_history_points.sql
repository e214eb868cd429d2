WITH docs AS (SELECT *, try_cast(body AS JSON) -> '$.prices[*]' AS entries FROM history_responses WHERE http_status = 200),
points AS (SELECT *, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS entry FROM docs)
SELECT response_id, pos, asset, currency,
    CASE WHEN json_type(entry, '$[0]') = 'UBIGINT' AND try_cast(entry ->> '$[0]' AS BIGINT) < 253402300800000
        THEN make_timestamptz((entry -> '$[0]')::BIGINT * 1000) END AS ts,
    CASE WHEN json_type(entry, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (entry -> '$[1]')::DOUBLE END AS price
FROM points
