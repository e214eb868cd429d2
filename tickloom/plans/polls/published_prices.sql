-- uses: attach_reference
SELECT b.poll_id, b.ts, b.price AS bitcoin_usd, b.ref_price AS bitcoin_usd_yesterday,
    e.price AS ethereum_usd, e.ref_price AS ethereum_usd_yesterday
FROM attach_reference b JOIN attach_reference e USING (poll_id, currency)
WHERE currency = 'usd' AND b.asset = 'bitcoin' AND e.asset = 'ethereum'
    AND b.ref_price IS NOT NULL AND e.ref_price IS NOT NULL
