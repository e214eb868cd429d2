-- uses: eth_transaction_upsert
WITH sides AS (
    SELECT from_id AS address, to_id AS other, true AS sends, * FROM eth_transaction_upsert
    UNION ALL SELECT to_id, from_id, false, * FROM eth_transaction_upsert
)
SELECT address, count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received,
    coalesce(sum(amount) FILTER (sends), 0) AS amount_sent, coalesce(sum(amount) FILTER (NOT sends), 0) AS amount_received,
    coalesce(sum(fee) FILTER (sends), 0) AS fees_paid, count(DISTINCT other) FILTER (other <> address) AS counterparties,
    min(blockno) AS first_block, max(blockno) AS last_block
FROM sides
GROUP BY ALL
