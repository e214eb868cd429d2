-- uses: btc_latest_details, eth_transaction_upsert, usable_quotes
WITH fees AS (
    SELECT 'bitcoin' AS chain, txid, first_seen AS seen_at, fee / 1e8 AS fee_coins FROM btc_latest_details
    UNION ALL SELECT 'ethereum', txid, first_seen, fee FROM eth_transaction_upsert
),
priced AS (
    SELECT f.*, last(q.price ORDER BY q.ts, q.seq) AS price
    FROM fees f
    LEFT JOIN usable_quotes q ON q.asset = f.chain AND q.currency = 'usd'
        AND epoch_us(f.seen_at) - epoch_us(q.ts) BETWEEN 0 AND 3600000000
    GROUP BY ALL
)
SELECT *, fee_coins * price AS fee_usd FROM priced
