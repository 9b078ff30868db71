WITH {{requests}},
labelled AS (
    SELECT
        strftime(timezone('UTC', ts), '%Y-%m-%d') AS of_day,
        env AS of_env,
        coalesce(action, 'unknown') AS of_action,
        (env, bucket_id) AS bucket,
        error_id
    FROM checked
)
SELECT
    coalesce(of_day, 'all') AS day,
    coalesce(of_env, 'all') AS env,
    coalesce(of_action, 'all') AS action,
    count(*) AS request_count,
    count(*) FILTER (error_id IS NULL) AS accepted_count,
    count(*) FILTER (error_id = 'ACTION_UNKNOWN_ACTION_TYPE') AS unknown_action_count,
    count(*) FILTER (error_id = 'ACTION_BUCKET_INVALID_BUCKET_PARAMETERS') AS invalid_count,
    count(*) FILTER (error_id = 'ACTION_BUCKET_SQL_BUCKET_ERROR') AS failed_count,
    count(DISTINCT bucket) FILTER (error_id IS NULL) AS bucket_count
FROM labelled
GROUP BY ROLLUP (of_day, of_env, of_action)
