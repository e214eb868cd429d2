WITH members AS (
    SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc,
        unnest(['btc_diff', 'btc_performance', 'btc_growth', 'eth_diff', 'eth_performance', 'eth_growth']) AS metric
    FROM metric_messages
)
SELECT partition_no, offset_no, metric, ts, coalesce(try_cast(doc ->> metric AS DOUBLE), 0) AS sample_value,
    NOT json_exists(doc, metric) AS defaulted
FROM members
WHERE json_type(doc) = 'OBJECT'
QUALIFY bool_and(
    coalesce(json_type(doc, metric), 'DOUBLE') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    OR ((doc ->> metric) IN ('NaN', 'Infinity', '-Infinity')) IS TRUE
) OVER (PARTITION BY partition_no, offset_no)
