WITH {{uploads}}
FROM members ANTI JOIN replacements USING (env, bucket_id)
UNION ALL
SELECT env, bucket_id, bucket_value FROM replacements
