-- uses: usable_quotes
SELECT asset, currency, last(q.seq ORDER BY q.ts, q.seq) AS seq, max(q.ts) AS ts,
    last(q.price ORDER BY q.ts, q.seq) AS price, max(q.price) AS high, first(q.ts ORDER BY q.price DESC, q.ts) AS high_ts,
    min(q.price) AS low, first(q.ts ORDER BY q.price, q.ts) AS low_ts
FROM usable_quotes q
GROUP BY asset, currency
