-- uses: btc_transaction_upsert
SELECT block_height, count(*) AS transactions, sum(fee)::BIGINT AS total_fee, sum(vsize)::BIGINT AS total_vsize,
    min(fee / vsize) AS min_rate, median(fee / vsize) AS median_rate, max(fee / vsize) AS max_rate,
    count(DISTINCT block_hash) AS hashes
FROM (SELECT *, (weight + 3) // 4 AS vsize FROM btc_transaction_upsert)
WHERE confirmed AND block_height IS NOT NULL AND weight > 0
GROUP BY ALL
