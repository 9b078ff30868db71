WITH {{uploads}},
{{bucket_sizes}}
SELECT
    env, bucket_id,
    count(*) AS submitted_count,
    count(*) - count(members.env) AS added_count,
    coalesce(any_value(size), 0) + added_count AS total_count
FROM adds
LEFT JOIN members USING (env, bucket_id, bucket_value)
LEFT JOIN sizes USING (env, bucket_id)
GROUP BY env, bucket_id
