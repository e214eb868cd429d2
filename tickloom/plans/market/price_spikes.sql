-- uses: usable_quotes
SELECT *, median(price) OVER w AS local_median
FROM usable_quotes
WINDOW w AS (PARTITION BY asset, currency ORDER BY ts, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER w >= 3 AND (price > 2 * local_median OR price < local_median / 2)
