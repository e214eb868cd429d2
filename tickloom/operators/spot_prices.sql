WITH docs AS (SELECT *, try_cast(body AS JSON) AS doc FROM spot_responses WHERE http_status = 200)
SELECT poll_id, a.key AS asset, c.key AS currency, fetched_at AS ts, c.value::DOUBLE AS price
FROM docs, json_each(doc) a, json_each(a.value) c
WHERE json_type(doc) = 'OBJECT' AND a.type = 'OBJECT' AND c.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
