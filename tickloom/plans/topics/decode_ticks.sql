-- uses: tick_prices
SELECT * REPLACE (price::FLOAT AS price, ref_price::FLOAT AS ref_price) FROM tick_prices
