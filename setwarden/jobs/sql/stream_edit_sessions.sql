WITH {{requests}},
paused AS (
    SELECT
        *,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY env, bucket_id ORDER BY ts)) AS pause
    FROM accepted
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800000000) OVER (PARTITION BY env, bucket_id ORDER BY ts) AS session
    FROM paused
)
SELECT
    env, bucket_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) FILTER (action = 'bucket-add') AS add_count,
    count(*) FILTER (action = 'bucket-delete') AS delete_count,
    count(*) FILTER (action = 'bucket-replace') AS replace_count,
    max(seq) AS last_seq
FROM numbered
GROUP BY env, bucket_id, session
