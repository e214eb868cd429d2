-- uses: eth_transaction_upsert
WITH calls AS (
    SELECT * REPLACE (translate(
        regexp_replace(method, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS method), first_seen::DATE AS day
    FROM eth_transaction_upsert
)
SELECT day, method, count(*) AS transactions, count(DISTINCT from_id) AS senders, sum(value_usd) AS total_value_usd,
    sum(fee) AS total_fee, median(fee) AS median_fee, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM calls
GROUP BY day, method
