-- uses: decode_ticks
SELECT partition_no, offset_no, b.ts, b.price AS bitcoin_usd, b.ref_price AS bitcoin_usd_yesterday,
    e.price AS ethereum_usd, e.ref_price AS ethereum_usd_yesterday
FROM decode_ticks b JOIN decode_ticks e USING (partition_no, offset_no)
WHERE b.asset = 'bitcoin' AND e.asset = 'ethereum'
