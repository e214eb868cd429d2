-- uses: lookback_price
SELECT * EXCLUDE (ref_seq), price - ref_price AS diff, price / nullif(ref_price, 0) - 1 AS performance,
    CASE WHEN price / nullif(ref_price, 0) < 0 THEN 'NaN'::DOUBLE
        ELSE pow(price / nullif(ref_price, 0), 1 / 24) - 1 END AS growth
FROM lookback_price
