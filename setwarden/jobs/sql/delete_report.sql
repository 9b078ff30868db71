WITH {{uploads}},
{{bucket_sizes}}
SELECT
    env, bucket_id,
    coalesce(any_value(size), 0) AS old_values_count,
    count(members.env) AS deleted_count,
    old_values_count - deleted_count AS new_values_count
FROM deletes
LEFT JOIN members USING (env, bucket_id, bucket_value)
LEFT JOIN sizes USING (env, bucket_id)
GROUP BY env, bucket_id
