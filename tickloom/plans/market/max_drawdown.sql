-- uses: usable_quotes
WITH peaks AS (SELECT *, max(price) OVER (PARTITION BY asset, currency ORDER BY ts, seq) AS peak FROM usable_quotes),
troughs AS (
    SELECT * FROM peaks
    QUALIFY row_number() OVER (PARTITION BY asset, currency ORDER BY 1 - price / peak DESC, ts, seq) = 1
)
SELECT asset, currency, 1 - t.price / t.peak AS drawdown, min(q.ts) FILTER (q.price = t.peak) AS peak_ts,
    t.peak AS peak_price, t.ts AS trough_ts, t.price AS trough_price,
    min(q.ts) FILTER (q.price >= t.peak AND (q.ts, q.seq) > (t.ts, t.seq)) AS recovered_ts
FROM troughs t JOIN usable_quotes q USING (asset, currency)
GROUP BY ALL
