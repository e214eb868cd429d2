-- uses: btc_summaries, btc_valid_details
SELECT e.response_id AS list_response_id, pos, d.response_id AS detail_response_id, txid, e.fetched_at AS listed_at,
    d.fetched_at AS detail_at, d.fee, confirmed
FROM btc_summaries e JOIN btc_valid_details d USING (txid)
WHERE abs(epoch_us(d.fetched_at) - epoch_us(e.fetched_at)) <= 600000000
