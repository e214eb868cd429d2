-- uses: decode_metrics
SELECT metric, partition_no, offset_no, ts, sample_value AS gauge_value, defaulted,
    count(*) OVER (PARTITION BY metric) AS updates
FROM decode_metrics
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY ts DESC, partition_no DESC, offset_no DESC) = 1
