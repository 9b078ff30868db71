WITH {{uploads}},
{{bucket_sizes}}
SELECT env, bucket_id, upload_id, coalesce(size, 0) AS old_values_count, count(*) AS new_values_count
FROM replacements LEFT JOIN sizes USING (env, bucket_id)
GROUP BY ALL
