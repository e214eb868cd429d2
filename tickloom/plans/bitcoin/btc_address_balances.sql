-- uses: btc_transaction_upsert, btc_ledger_entries
WITH blocks AS (
    SELECT address, block_height, count(DISTINCT txid) AS transactions,
        coalesce(sum(value) FILTER (side = 'out'), 0)::BIGINT AS received,
        coalesce(sum(value) FILTER (side = 'in'), 0)::BIGINT AS spent
    FROM btc_ledger_entries JOIN btc_transaction_upsert USING (txid)
    WHERE confirmed AND block_height IS NOT NULL AND address IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(received - spent) OVER (PARTITION BY address ORDER BY block_height))::BIGINT AS balance FROM blocks
