-- uses: eth_displayed_fields
SELECT page_id, pos, f.blockno AS shown_block, f.fee AS shown_fee, try_cast(f.blockno AS BIGINT) AS blockno,
    CASE WHEN isfinite(try_cast(f.fee AS DOUBLE)) THEN try_cast(f.fee AS DOUBLE) END AS fee
FROM eth_displayed_fields f
