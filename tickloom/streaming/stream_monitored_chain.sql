-- uses: prices_end_to_end, published_prices
WITH batches AS (
    SELECT date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS minute, count(*) AS ticks,
        sum((bitcoin_usd::FLOAT)::DOUBLE + (ethereum_usd::FLOAT)::DOUBLE) AS total_usd
    FROM published_prices
    GROUP BY ALL
),
held AS (
    SELECT sample_ts, total_usd, sent
    FROM (SELECT DISTINCT sample_ts FROM prices_end_to_end)
    ASOF JOIN (SELECT *, sum(ticks) OVER (ORDER BY minute) AS sent FROM batches) ON sample_ts >= minute
)
SELECT 'processed_data_consumer' AS job, metric, sample_ts, sample_value FROM prices_end_to_end
UNION ALL SELECT 'spark_consumer', 'total_usd', sample_ts, total_usd FROM held
UNION ALL SELECT 'crypto_producer', 'messages_sent_total', sample_ts, sent FROM held
UNION ALL SELECT 'crypto_producer', 'errors_sending_total', sample_ts, 0 FROM held
