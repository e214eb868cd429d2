-- uses: eth_displayed_fields
SELECT page_id, pos, width FROM eth_displayed_fields
