-- uses: usable_quotes
WITH probes AS (
    SELECT *, date_trunc('second', ts) - to_hours(hours) AS lo
    FROM (SELECT *, unnest([1, 24, 72]) AS hours FROM usable_quotes)
),
history AS (SELECT asset, currency, ts, arg_min(price, seq) AS price FROM usable_quotes GROUP BY ALL),
returns AS (
    SELECT q.*, CASE WHEN h.ts <= q.lo + to_seconds(hours * 150) THEN q.price / h.price - 1 END AS change
    FROM probes q ASOF LEFT JOIN history h ON h.asset = q.asset AND h.currency = q.currency AND q.lo <= h.ts
)
SELECT seq, ts, asset, currency, price, max(change) FILTER (hours = 1) AS return_1h,
    max(change) FILTER (hours = 24) AS return_24h, max(change) FILTER (hours = 72) AS return_72h
FROM returns
GROUP BY ALL
