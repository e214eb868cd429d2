-- uses: eth_transactions
SELECT * EXCLUDE (fetched_at) FROM eth_transactions
