WITH {{requests}},
applied AS (FROM accepted WHERE action = 'bucket-replace'),
{{replay}},
{{sizes_around}}
SELECT
    seq, env, bucket_id, status, error_id,
    size_before AS old_values_count,
    size_after AS new_values_count
FROM outcomes
WHERE action = 'bucket-replace'
