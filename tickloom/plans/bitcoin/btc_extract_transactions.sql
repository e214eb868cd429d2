-- uses: btc_list_entries, btc_transaction_totals
SELECT response_id, pos,
    CASE WHEN NOT valid THEN 'bad_entry' WHEN t.txid IS NULL THEN 'no_detail' ELSE 'ok' END AS outcome,
    e.txid, t.* EXCLUDE (txid)
FROM btc_list_entries e LEFT JOIN btc_transaction_totals t ON t.txid = e.txid
