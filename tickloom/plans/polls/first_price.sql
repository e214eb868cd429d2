-- uses: price_history_points
WITH newest AS (
    SELECT * FROM history_responses
    WHERE poll_id IS NOT NULL AND http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY poll_id, asset, currency ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT n.poll_id, n.asset, n.currency, p.price AS ref_price
FROM newest n LEFT JOIN price_history_points p ON p.response_id = n.response_id AND p.pos = 0
