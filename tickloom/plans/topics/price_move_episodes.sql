-- uses: tick_returns
WITH states AS (
    SELECT *, row_number() OVER w AS n,
        coalesce(last_value(
            CASE WHEN abs(performance) >= 0.02 THEN true WHEN abs(performance) < 0.01 THEN false END IGNORE NULLS
        ) OVER w, false) AS is_open
    FROM tick_returns
    WINDOW w AS (PARTITION BY asset ORDER BY ts, partition_no, offset_no)
),
changes AS (SELECT *, lag(is_open, 1, false) OVER (PARTITION BY asset ORDER BY n) AS was_open FROM states),
numbered AS (
    SELECT *, count(*) FILTER (is_open AND NOT was_open) OVER (PARTITION BY asset ORDER BY n) AS episode FROM changes
)
SELECT asset, episode, min(ts) AS opened_at, min(ts) FILTER (NOT is_open) AS closed_at,
    count(*) FILTER (is_open) AS ticks, max(abs(performance)) FILTER (is_open) AS peak_move
FROM numbered
WHERE is_open OR was_open
GROUP BY ALL
