-- uses: btc_transaction_upsert, btc_ledger_entries
WITH entries AS (SELECT * FROM btc_ledger_entries JOIN btc_transaction_upsert USING (txid))
SELECT txid, idx, value, address, script_type, block_height,
    EXISTS (FROM entries s WHERE s.spent_txid = o.txid AND s.spent_idx = o.idx AND NOT s.confirmed) AS pending_spend
FROM entries o
WHERE side = 'out' AND confirmed
    AND NOT EXISTS (FROM entries s WHERE s.spent_txid = o.txid AND s.spent_idx = o.idx AND s.confirmed)
