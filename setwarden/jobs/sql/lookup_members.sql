WITH {{answered_lookups}},
{{bucket_sizes}}
SELECT
    lookup_id,
    CASE
        WHEN env IS NULL OR bucket_id IS NULL OR bucket_value IS NULL THEN 'invalid'
        WHEN size IS NULL THEN 'empty_bucket'
        WHEN is_hit THEN 'hit'
        ELSE 'miss'
    END AS result
FROM answered LEFT JOIN sizes USING (env, bucket_id)
