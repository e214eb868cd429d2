-- uses: eth_displayed_fields
SELECT page_id, pos, from_name AS shown,
    CASE WHEN label <> '' AND label NOT LIKE '0x%' AND label IS DISTINCT FROM from_id THEN label END AS name
FROM (SELECT *, regexp_replace(from_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS label FROM eth_displayed_fields)
