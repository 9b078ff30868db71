answered AS (
    SELECT DISTINCT lookups.*, members.env IS NOT NULL AS is_hit
    FROM lookups LEFT JOIN members USING (env, bucket_id, bucket_value)
)
