-- uses: usable_quotes
WITH prices AS (
    SELECT asset, currency, ts, arg_max(price, seq) AS price
    FROM usable_quotes SEMI JOIN watchlist USING (asset, currency)
    GROUP BY ALL
),
minutes AS (SELECT date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS minute FROM prices),
grid AS (
    SELECT *, unnest((SELECT generate_series(min(minute), max(minute), INTERVAL 1 MINUTE) FROM minutes)) AS sample_ts
    FROM (SELECT DISTINCT * FROM watchlist)
)
SELECT g.currency, sample_ts, coalesce(sum(price), 0) AS total, count(price)::INT AS priced,
    (count(*) - count(price))::INT AS unpriced
FROM grid g ASOF LEFT JOIN prices p ON p.asset = g.asset AND p.currency = g.currency AND g.sample_ts >= p.ts
GROUP BY ALL
