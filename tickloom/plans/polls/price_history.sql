-- uses: price_history_points
SELECT p.*, r.fetched_at
FROM price_history_points p JOIN history_responses r USING (response_id)
WHERE ts IS NOT NULL AND price IS NOT NULL
