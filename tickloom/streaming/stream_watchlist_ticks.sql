-- uses: spot_prices
SELECT p.*, first(h.price ORDER BY h.ts, h.seq) AS ref_price
FROM (FROM spot_prices SEMI JOIN watchlist USING (asset, currency)) p
LEFT JOIN price_quotes h ON h.asset = p.asset AND h.currency = p.currency AND h.price IS NOT NULL
    AND epoch_us(h.ts) - (epoch_us(p.ts) // 1000000 - 86400) * 1000000 BETWEEN 0 AND 3600000000
GROUP BY ALL
