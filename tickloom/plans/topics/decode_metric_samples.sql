-- uses: decode_metrics
SELECT * FROM decode_metrics
