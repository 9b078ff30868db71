SELECT env, bucket_id, count(bucket_value) AS value_count
FROM (SELECT DISTINCT * FROM bucket_picks WHERE env IS NOT NULL AND bucket_id IS NOT NULL)
LEFT JOIN members USING (env, bucket_id)
GROUP BY ALL
