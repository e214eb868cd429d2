-- uses: lookback_bounds
WITH quotes AS (SELECT DISTINCT * FROM price_quotes JOIN lookback_bounds USING (seq, ts)),
history AS (
    SELECT * FROM price_quotes
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset, currency, ts ORDER BY seq) = 1
)
SELECT q.seq, q.ts, q.asset, q.currency, q.price, CASE WHEN h.ts <= q.hi THEN h.seq END AS ref_seq,
    CASE WHEN h.ts <= q.hi THEN h.ts END AS ref_ts, CASE WHEN h.ts <= q.hi THEN h.price END AS ref_price
FROM quotes q ASOF LEFT JOIN history h ON h.asset = q.asset AND h.currency = q.currency AND q.lo <= h.ts
