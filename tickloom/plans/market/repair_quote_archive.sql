-- uses: usable_quotes, quote_gaps, price_history_upsert
SELECT asset, currency, ts, 'quote' AS source, seq AS source_id, price FROM usable_quotes
UNION ALL
SELECT asset, currency, ts, 'history', response_id, price
FROM price_history_upsert JOIN quote_gaps USING (asset, currency)
WHERE isfinite(price) AND price > 0 AND gap_start < ts AND ts < gap_end
