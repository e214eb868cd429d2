-- uses: btc_summaries, btc_latest_details
SELECT s.response_id, s.pos, txid, d.response_id AS detail_response_id, d.fee
FROM btc_summaries s LEFT JOIN btc_latest_details d USING (txid)
