-- uses: eth_displayed_fields
SELECT page_id, pos, to_name AS shown, CASE WHEN label NOT LIKE '0x%' THEN label END AS name
FROM (SELECT *, regexp_replace(to_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS label FROM eth_displayed_fields)
