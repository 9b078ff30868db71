WITH promoted AS (
    SELECT 'prod' AS env, bucket_id, bucket_value
    FROM members SEMI JOIN bucket_picks USING (env, bucket_id)
    WHERE members.env = 'dev'
)
FROM members ANTI JOIN promoted USING (env, bucket_id)
UNION ALL
FROM promoted
