-- uses: decode_ticks
SELECT partition_no, offset_no, asset, price::DOUBLE / nullif(ref_price, 0) - 1 AS performance FROM decode_ticks
