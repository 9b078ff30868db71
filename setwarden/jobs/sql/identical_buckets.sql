SELECT
    env, bucket_id,
    min(bucket_id) OVER same_content AS first_bucket_id,
    count(*) OVER same_content AS group_size,
    len(content) AS value_count
FROM (SELECT env, bucket_id, list_sort(list(bucket_value)) AS content FROM members GROUP BY ALL)
WINDOW same_content AS (PARTITION BY env, content)
QUALIFY group_size > 1
