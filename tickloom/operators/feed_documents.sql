SELECT DISTINCT frame_id, connection_id, received_at, try_cast(payload AS JSON) AS doc
FROM feed_frames
WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
