-- uses: price_history
SELECT asset, currency, ts, price, response_id
FROM price_history
QUALIFY row_number() OVER (PARTITION BY asset, currency, ts ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
