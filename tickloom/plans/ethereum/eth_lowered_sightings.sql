-- uses: eth_transactions
SELECT * EXCLUDE (txid, from_id, to_id),
    translate(COLUMNS(['txid', 'from_id', 'to_id']), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
FROM eth_transactions
