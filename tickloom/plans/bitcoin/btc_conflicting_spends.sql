-- uses: btc_latest_details
WITH claims AS (
    SELECT DISTINCT spend ->> 'txid' AS spent_txid, (spend -> 'vout')::BIGINT AS spent_idx, txid, fee, confirmed
    FROM (SELECT *, unnest(vin) AS spend FROM btc_latest_details)
    WHERE NOT (spend -> 'is_coinbase')::BOOLEAN
)
SELECT *, count(*) OVER (PARTITION BY spent_txid, spent_idx) AS claimants FROM claims QUALIFY claimants > 1
