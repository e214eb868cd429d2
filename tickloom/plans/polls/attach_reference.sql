-- uses: spot_prices, first_price
SELECT s.*, f.ref_price FROM spot_prices s LEFT JOIN first_price f USING (poll_id, asset, currency)
