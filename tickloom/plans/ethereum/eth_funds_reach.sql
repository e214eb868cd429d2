-- uses: eth_transaction_upsert
WITH RECURSIVE transfers AS MATERIALIZED (SELECT from_id, to_id, blockno FROM eth_transaction_upsert WHERE amount > 0),
origin AS (SELECT from_id FROM transfers GROUP BY from_id ORDER BY count(*) DESC, from_id LIMIT 1),
used AS (
    SELECT * FROM transfers SEMI JOIN origin USING (from_id)
    UNION
    SELECT t.* FROM transfers t JOIN used u ON t.from_id = u.to_id AND t.blockno > u.blockno
)
SELECT to_id AS address, (FROM origin) AS source, min(blockno) AS first_block,
    first(from_id ORDER BY blockno, from_id) AS via
FROM used
WHERE to_id <> (FROM origin)
GROUP BY to_id
