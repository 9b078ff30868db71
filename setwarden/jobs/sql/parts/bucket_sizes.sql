sizes AS (SELECT env, bucket_id, count(*) AS size FROM members GROUP BY ALL)
