-- uses: eth_displayed_fields, parse_number, parse_amount, parse_money, sender_name, recipient_name
SELECT page_id, pos, txid, method, n.blockno, a.amount, m.value_usd, n.fee, age,
    from_id, s.name AS from_name, to_id, r.name AS to_name, fetched_at
FROM eth_displayed_fields
JOIN parse_number n USING (page_id, pos)
JOIN parse_amount a USING (page_id, pos)
JOIN parse_money m USING (page_id, pos)
JOIN sender_name s USING (page_id, pos)
JOIN recipient_name r USING (page_id, pos)
WHERE txid || from_id || to_id IS NOT NULL AND isfinite(n.blockno + a.amount + m.value_usd + n.fee)
