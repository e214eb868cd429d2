-- uses: eth_displayed_fields
SELECT page_id, pos, f.value_usd AS shown, try_cast(replace(f.value_usd[2:], ',', '') AS DOUBLE) AS value_usd
FROM eth_displayed_fields f
