-- uses: btc_readable_lists, btc_extract_transactions, eth_page_audit, feed_documents
SELECT 'bitcoin' AS source, count(*) AS documents,
    count(*) - (SELECT count(*) FROM btc_readable_lists) AS unreadable,
    (SELECT count(*) FROM btc_extract_transactions WHERE outcome = 'ok') AS records,
    (SELECT count(*) FROM btc_extract_transactions WHERE outcome <> 'ok') AS rejected
FROM btc_list_responses
UNION ALL
SELECT 'ethereum', count(*),
    count(*) FILTER (
        regexp_matches(regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'), '(?i)<tr\b') IS NOT TRUE
    ),
    (SELECT coalesce(sum(accepted), 0)::BIGINT FROM eth_page_audit),
    (SELECT coalesce(sum(data_rows - accepted), 0)::BIGINT FROM eth_page_audit)
FROM eth_pages
UNION ALL
SELECT 'feed', count(DISTINCT frame_id), count(DISTINCT frame_id) - (SELECT count(*) FROM feed_documents),
    (SELECT count(*) FROM feed_documents, json_each(doc)), 0
FROM feed_frames
