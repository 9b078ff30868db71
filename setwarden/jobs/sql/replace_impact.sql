WITH {{requests}},
{{effects}}
SELECT
    seq, env, bucket_id,
    size_before - removed AS kept_count,
    removed AS dropped_count,
    inserted AS gained_count,
    listed = [''] AND removed > 0 AS wiped
FROM outcomes
WHERE action = 'bucket-replace' AND status = 1
