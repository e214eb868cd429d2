-- uses: eth_displayed_fields
SELECT page_id, pos, f.amount AS shown, try_cast(left(f.amount, -4) AS DOUBLE) AS amount FROM eth_displayed_fields f
