SELECT DISTINCT * REPLACE (CASE WHEN isfinite(duration_s) THEN duration_s END AS duration_s) FROM producer_log
