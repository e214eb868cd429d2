-- uses: btc_summaries, btc_transaction_totals
SELECT txid, t.fee, input_value - output_value AS implied_fee, count(s.pos) AS listings,
    count(*) FILTER (s.fee <> t.fee) AS differing_listings
FROM btc_transaction_totals t LEFT JOIN btc_summaries s USING (txid)
GROUP BY txid, t.fee, input_value, output_value
HAVING implied_fee <> t.fee OR differing_listings > 0
