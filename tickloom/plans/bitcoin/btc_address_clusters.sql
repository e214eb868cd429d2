-- uses: btc_ledger_entries
WITH RECURSIVE spenders AS MATERIALIZED (
    SELECT DISTINCT txid, address FROM btc_ledger_entries WHERE side = 'in' AND address IS NOT NULL
),
labels(address, cluster_id) USING KEY (address) AS (
    SELECT DISTINCT address, address FROM btc_ledger_entries WHERE address IS NOT NULL
    UNION ALL
    SELECT b.address, min(changed.cluster_id)
    FROM labels changed
    JOIN spenders a ON a.address = changed.address
    JOIN spenders b ON b.txid = a.txid
    JOIN recurring.labels known ON known.address = b.address AND changed.cluster_id < known.cluster_id
    GROUP BY b.address
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
