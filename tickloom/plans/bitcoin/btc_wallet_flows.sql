-- uses: btc_latest_details, btc_ledger_entries, btc_address_clusters
WITH entries AS (
    SELECT txid, side, value, cluster_id
    FROM btc_ledger_entries JOIN btc_address_clusters USING (address)
    WHERE txid IN (SELECT txid FROM btc_latest_details WHERE confirmed)
),
payers AS (SELECT DISTINCT txid, cluster_id AS payer FROM entries WHERE side = 'in')
SELECT payer, cluster_id AS payee, count(DISTINCT txid) AS transactions, count(*) AS outputs,
    try_cast(sum(value) AS BIGINT) AS value, payer = cluster_id AS is_change
FROM entries JOIN payers USING (txid)
WHERE side = 'out'
GROUP BY payer, cluster_id
