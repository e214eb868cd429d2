-- uses: usable_quotes
WITH steps AS (
    SELECT asset, currency, ts, lead(ts) OVER (PARTITION BY asset, currency ORDER BY ts) AS next_ts FROM usable_quotes
),
gaps AS (SELECT *, coalesce(next_ts, (SELECT max(ts) FROM price_quotes)) AS gap_end FROM steps)
SELECT asset, currency, ts AS gap_start, gap_end, (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS gap_seconds,
    next_ts IS NULL AS ongoing
FROM gaps
WHERE gap_seconds > 3600
