-- uses: published_prices
WITH ticks AS (
    SELECT *, date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS minute
    FROM published_prices
    QUALIFY poll_id = max(poll_id) OVER (PARTITION BY ts)
),
prices AS (
    SELECT poll_id, 'btc' AS symbol, bitcoin_usd::FLOAT AS p, bitcoin_usd_yesterday::FLOAT AS r FROM ticks
    UNION ALL SELECT poll_id, 'eth', ethereum_usd::FLOAT, ethereum_usd_yesterday::FLOAT FROM ticks
),
gauges AS (
    SELECT poll_id, symbol || unnest(['_diff', '_performance', '_growth']) AS metric,
        unnest([(p - r)::DOUBLE, p::DOUBLE / nullif(r, 0) - 1, pow(p::DOUBLE / nullif(r, 0), 1 / 24) - 1]) AS reading
    FROM prices
),
grid AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS sample_ts FROM ticks)
SELECT metric, sample_ts, coalesce(reading, 0) AS sample_value, poll_id
FROM grid ASOF JOIN ticks ON sample_ts >= ts JOIN gauges USING (poll_id)
