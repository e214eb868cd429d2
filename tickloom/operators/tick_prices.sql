WITH docs AS (SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM tick_messages),
members AS (
    SELECT *, doc -> asset -> 'usd' AS today, doc -> asset -> 'usd_yesterday' AS yesterday
    FROM (SELECT *, unnest(['bitcoin', 'ethereum']) AS asset FROM docs)
)
SELECT partition_no, offset_no, ts, coalesce(json_type(doc) = 'OBJECT', false) AS readable, asset,
    CASE WHEN json_type(today) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN today::DOUBLE END AS price,
    CASE WHEN json_type(yesterday) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN yesterday::DOUBLE END AS ref_price
FROM members
