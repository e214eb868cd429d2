WITH steps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY connection_id ORDER BY received_at) + INTERVAL 60 SECOND AS stalled
    FROM (SELECT DISTINCT * FROM feed_frames)
),
numbered AS (SELECT *, count(*) FILTER (stalled) OVER (PARTITION BY connection_id ORDER BY received_at) AS n FROM steps)
SELECT connection_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS frames,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM numbered
GROUP BY connection_id, n
