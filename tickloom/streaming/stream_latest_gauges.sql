-- uses: stream_latest_values
SELECT metric, gauge_value, ts, updates FROM stream_latest_values
