WITH {{calls}},
points AS (
    SELECT
        action,
        len(tokens) AS x,
        elapsed_ms AS y,
        CASE WHEN min(x) OVER per_action < max(x) OVER per_action
            THEN regr_slope(y, x) OVER per_action END AS ms_per_token,
        avg(y) OVER per_action - ms_per_token * avg(x) OVER per_action AS base_ms
    FROM accepted JOIN calls ON seq = call_id
    WHERE elapsed_ms IS NOT NULL
    WINDOW per_action AS (PARTITION BY action)
)
SELECT
    action,
    count(*) AS call_count,
    base_ms,
    ms_per_token,
    sqrt(avg(pow(base_ms + ms_per_token * x - y, 2))) AS rmse_ms,
    CASE WHEN ms_per_token > 0 THEN (120000 - base_ms) / ms_per_token END AS timeout_tokens
FROM points
GROUP BY ALL
