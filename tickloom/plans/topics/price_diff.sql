-- uses: decode_ticks
SELECT partition_no, offset_no, asset, price - ref_price AS diff FROM decode_ticks
