held AS (
    SELECT *, count(*) OVER (PARTITION BY env, bucket_id) AS size FROM members WHERE bucket_value <> ''
),
bucket_overlaps AS (
    SELECT
        env,
        a.bucket_id AS bucket_a,
        b.bucket_id AS bucket_b,
        a.size AS size_a,
        b.size AS size_b,
        count(*) AS shared_count
    FROM held AS a JOIN held AS b USING (env, bucket_value)
    GROUP BY ALL
)
