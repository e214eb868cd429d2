-- uses: lookback_price, lookback_changes
SELECT p.* EXCLUDE (ref_ts), diff, performance, growth
FROM lookback_price p JOIN lookback_changes USING (seq)
WHERE p.price IS NOT NULL AND ref_seq IS NOT NULL
