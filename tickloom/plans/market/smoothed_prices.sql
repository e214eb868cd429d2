-- uses: usable_quotes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY asset, currency ORDER BY ts, seq) AS n FROM usable_quotes
),
walk AS (
    SELECT *, price AS smoothed FROM numbered WHERE n = 1
    UNION ALL
    SELECT q.*, q.price + pow(0.5, (epoch_us(q.ts) - epoch_us(w.ts)) / 3600e6) * (w.smoothed - q.price)
    FROM walk w JOIN numbered q ON q.asset = w.asset AND q.currency = w.currency AND q.n = w.n + 1
)
SELECT * EXCLUDE (n) FROM walk
