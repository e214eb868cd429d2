-- uses: flatten_ticks
SELECT partition_no, offset_no, coalesce(bitcoin_usd, 0) + coalesce(ethereum_usd, 0) AS total_usd FROM flatten_ticks
