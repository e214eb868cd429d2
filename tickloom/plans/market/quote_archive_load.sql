WITH flagged AS (SELECT *, (isfinite(price) AND price > 0) IS TRUE AS good FROM price_quotes)
SELECT ts::DATE AS day, asset, currency, count(*) AS received, count(*) - count(DISTINCT seq) AS repeats,
    count(DISTINCT seq) FILTER (NOT good) AS rejected, count(DISTINCT seq) FILTER (good) AS stored,
    min(ts) FILTER (good) AS first_ts, max(ts) FILTER (good) AS last_ts
FROM flagged
GROUP BY ALL
