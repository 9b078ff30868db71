WITH {{requests}},
applied AS (FROM accepted WHERE action = 'bucket-delete'),
{{replay}},
{{sizes_around}}
SELECT
    seq, env, bucket_id, status, error_id,
    size_before AS old_values_count,
    size_after AS new_values_count,
    removed AS deleted_count
FROM outcomes
WHERE action = 'bucket-delete'
