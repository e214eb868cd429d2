-- uses: decode_ticks
SELECT partition_no, offset_no, asset, pow(price::DOUBLE / nullif(ref_price, 0), 1 / 24) - 1 AS growth FROM decode_ticks
