-- uses: spot_prices
SELECT *, EXISTS (FROM watchlist w WHERE w.asset = s.asset AND w.currency = s.currency) AS watched
FROM spot_prices s
