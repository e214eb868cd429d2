-- uses: lookback_changes
WITH closing AS (
    SELECT *, ts::DATE AS day, CASE WHEN performance > 0 THEN 'gainer' WHEN performance < 0 THEN 'loser' END AS side
    FROM lookback_changes
    WHERE currency = 'usd' AND isfinite(price) AND price > 0 AND isfinite(ref_price) AND ref_price > 0
    QUALIFY row_number() OVER (PARTITION BY asset, day ORDER BY ts DESC, seq DESC) = 1
)
SELECT day, side, (row_number() OVER (PARTITION BY day, side ORDER BY abs(performance) DESC, asset))::INT AS place,
    asset, price, ref_price, performance
FROM closing
WHERE side IS NOT NULL
QUALIFY place <= 10
