WITH {{requests}},
applied AS (FROM accepted),
{{replay}},
{{bucket_sizes}},
days AS (SELECT DISTINCT timezone('UTC', ts)::DATE AS day FROM requests),
held AS (
    SELECT env, bucket_id, day, bucket_value
    FROM touches JOIN days ON ts IS NULL OR timezone('UTC', ts)::DATE <= day
    GROUP BY ALL
    HAVING last(present ORDER BY seq NULLS FIRST)
),
calendar AS (SELECT DISTINCT env, bucket_id, unnest((SELECT list(day) FROM days)) AS day FROM accepted)
SELECT
    env, bucket_id, day,
    count(bucket_value) AS value_count,
    value_count - lag(value_count, 1, coalesce(size, 0)) OVER (PARTITION BY env, bucket_id ORDER BY day)
        AS net_change
FROM calendar
LEFT JOIN held USING (env, bucket_id, day)
LEFT JOIN sizes USING (env, bucket_id)
GROUP BY env, bucket_id, day, size
