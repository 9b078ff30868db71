WITH {{answered_lookups}},
{{bucket_sizes}}
SELECT
    env, bucket_id,
    size AS value_count,
    count(bucket_value) AS lookup_count,
    count(*) FILTER (is_hit) AS hit_count,
    size - count(DISTINCT bucket_value) FILTER (is_hit) AS unused_count,
    max(ts) FILTER (is_hit) AS last_hit_ts
FROM sizes LEFT JOIN answered USING (env, bucket_id)
GROUP BY env, bucket_id, size
