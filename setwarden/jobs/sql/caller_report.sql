WITH {{calls}},
judged AS (
    SELECT
        coalesce(caller, 'unknown') AS tool, seq, env, bucket_id, error_id,
        count(*) OVER (PARTITION BY tool, error_id) AS frequency
    FROM calls LEFT JOIN checked ON seq = call_id
)
SELECT
    tool AS caller,
    count(*) AS call_count,
    count(*) - count(seq) AS unrouted_count,
    count(error_id) AS rejected_count,
    count(seq) - count(error_id) AS accepted_count,
    count(DISTINCT (env, bucket_id)) FILTER (seq IS NOT NULL AND error_id IS NULL) AS bucket_count,
    any_value(error_id ORDER BY frequency DESC, error_id) AS top_error_id
FROM judged
GROUP BY tool
