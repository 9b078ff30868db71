WITH {{requests}},
remaining AS (
    SELECT
        *,
        max(seq) FILTER (action = 'bucket-replace') OVER (PARTITION BY env, bucket_id) AS cleared_seq
    FROM listings
    QUALIFY cleared_seq IS NULL OR seq >= cleared_seq
)
SELECT
    env, bucket_id, bucket_value,
    max(seq) AS last_seq,
    arg_max(action, seq) <> 'bucket-delete' AS present,
    cleared_seq IS NOT NULL AS cleared
FROM remaining
GROUP BY ALL
