WITH {{answered_lookups}}
SELECT
    to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
    env, bucket_id,
    count(*) AS lookup_count,
    count(*) FILTER (is_hit) AS hit_count
FROM answered
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
