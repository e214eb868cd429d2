-- uses: eth_displayed_fields, eth_transactions
SELECT p.page_id, p.fetched_at, http_status, count(r.pos)::INT AS data_rows, count(t.pos)::INT AS accepted,
    (count(*) FILTER (width < 12))::INT AS short_rows, (count(*) FILTER (width >= 12 AND t.pos IS NULL))::INT AS malformed
FROM eth_pages p
LEFT JOIN eth_displayed_fields r ON r.page_id = p.page_id
LEFT JOIN eth_transactions t ON t.page_id = r.page_id AND t.pos = r.pos
GROUP BY ALL
