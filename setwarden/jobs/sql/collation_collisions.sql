SELECT
    env, bucket_id,
    rtrim({{lower_text}}, ' ') AS match_key,
    count(*) AS spelling_count,
    min(text) AS kept_value
FROM (SELECT env, bucket_id, bucket_value AS text FROM members)
GROUP BY ALL
HAVING count(*) > 1
