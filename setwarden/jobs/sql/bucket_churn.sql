WITH {{requests}},
{{effects}},
flapping AS (
    SELECT env, bucket_id, count(*) AS flapping_count
    FROM (SELECT env, bucket_id, bucket_value FROM changes GROUP BY ALL HAVING count(seq) >= 3)
    GROUP BY ALL
)
SELECT
    env, bucket_id,
    count(*) AS request_count,
    count(*) FILTER (inserted + removed = 0) AS idle_count,
    sum(inserted)::BIGINT AS inserted_count,
    sum(removed)::BIGINT AS removed_count,
    coalesce(flapping_count, 0) AS flapping_count,
    arg_min(size_before, seq) AS size_start,
    arg_max(size_after, seq) AS size_end
FROM outcomes LEFT JOIN flapping USING (env, bucket_id)
WHERE status = 1
GROUP BY ALL
