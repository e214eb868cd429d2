-- uses: feed_documents
WITH RECURSIVE nodes AS (
    SELECT frame_id, received_at, '' AS path, doc AS node, 'OBJECT' AS type FROM feed_documents
    UNION ALL
    SELECT frame_id, received_at,
        n.path || '/' || CASE WHEN n.type = 'ARRAY' THEN '*'
            ELSE replace(replace(replace(c.key, '~', '~0'), '/', '~1'), '*', '~2') END,
        c.value, c.type
    FROM nodes n, json_each(n.node) c
    WHERE n.type IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END AS kind,
    count(*) AS occurrences, count(DISTINCT frame_id) AS frames, min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM nodes
WHERE path <> ''
GROUP BY ALL
