-- uses: btc_latest_details
WITH grid AS (
    SELECT unnest(generate_series(
        (epoch_us(min(fetched_at)) + 599999999) // 600000000 * 600, epoch_us(max(fetched_at)) // 1000000, 600
    )) AS second
    FROM btc_tx_responses
)
SELECT to_timestamp(second) AS sample_ts, count(txid) AS waiting, coalesce(sum(weight), 0)::BIGINT AS total_weight,
    coalesce(sum(fee), 0)::BIGINT AS total_fee
FROM grid LEFT JOIN btc_latest_details ON confirmed AND first_seen <= to_timestamp(second) AND second < block_time
GROUP BY ALL
