WITH {{overlaps}}
SELECT
    env,
    bucket_a AS bucket_id,
    size_a AS value_count,
    count(*) AS superset_count,
    first(bucket_b ORDER BY size_b, bucket_b) AS parent_bucket_id,
    min(size_b) AS parent_value_count
FROM bucket_overlaps
WHERE shared_count = size_a AND size_a < size_b
GROUP BY ALL
