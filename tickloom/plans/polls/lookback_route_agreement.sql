-- uses: attach_reference
WITH candidates AS (
    SELECT p.poll_id, p.asset, p.currency, p.ts::DATE AS day, p.ref_price AS a, first(h.price ORDER BY h.ts, h.seq) AS b
    FROM attach_reference p
    LEFT JOIN price_quotes h ON h.asset = p.asset AND h.currency = p.currency AND h.price IS NOT NULL
        AND epoch_us(h.ts) - (epoch_us(p.ts) // 1000000 - 86400) * 1000000 BETWEEN 0 AND 3600000000
    GROUP BY ALL
),
flags AS (SELECT *, (isfinite(a) AND a > 0) IS TRUE AS has_a, (isfinite(b) AND b > 0) IS TRUE AS has_b FROM candidates)
SELECT asset, currency, day, count(*) AS polls,
    count(*) FILTER (has_a AND has_b) AS in_both, count(*) FILTER (has_a AND NOT has_b) AS response_only,
    count(*) FILTER (has_b AND NOT has_a) AS archive_only, count(*) FILTER (NOT has_a AND NOT has_b) AS in_neither,
    max(abs(a / nullif(b, 0) - 1)) FILTER (has_a AND has_b) AS max_gap
FROM flags
GROUP BY ALL
