WITH {{usable_copy}}
SELECT
    env, bucket_id, bucket_value,
    CASE WHEN n IS NULL THEN 'missing' WHEN members.env IS NULL THEN 'extra' ELSE 'repeated' END
        AS problem,
    coalesce(n, 0) AS copy_count
FROM members
FULL JOIN (SELECT *, count(*) AS n FROM usable_copy GROUP BY ALL) USING (env, bucket_id, bucket_value)
WHERE members.env IS NULL OR n IS DISTINCT FROM 1
