-- uses: btc_transaction_upsert, btc_ledger_entries
SELECT t.txid, fee, size, weight, confirmed, inputs, outputs,
    coalesce(sum(value) FILTER (side = 'in'), 0)::BIGINT AS input_value,
    coalesce(sum(value) FILTER (side = 'out'), 0)::BIGINT AS output_value
FROM btc_transaction_upsert t LEFT JOIN btc_ledger_entries USING (txid)
GROUP BY ALL
