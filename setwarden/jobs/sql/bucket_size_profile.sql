WITH buckets AS (
    SELECT env, bucket_id, count(*) AS size, sum(strlen(bucket_value)) AS bytes
    FROM members
    GROUP BY ALL
)
SELECT
    env,
    pow(2, floor(log2(size)))::BIGINT AS size_class,
    count(*) AS bucket_count,
    sum(size)::BIGINT AS member_count,
    sum(bytes)::BIGINT AS value_bytes,
    max(size) AS largest_size,
    first(bucket_id ORDER BY size DESC, bucket_id) AS largest_bucket_id
FROM buckets
GROUP BY ALL
