-- uses: attach_reference
SELECT * EXCLUDE (ts), price - ref_price AS diff, price / nullif(ref_price, 0) - 1 AS performance,
    pow(price / nullif(ref_price, 0), 1 / 24) - 1 AS growth
FROM attach_reference
