WITH {{requests}},
applied AS (FROM accepted WHERE action = 'bucket-add'),
{{replay}},
{{sizes_around}}
SELECT
    seq, env, bucket_id, status, error_id,
    inserted AS added_count,
    size_after AS total_count,
    CASE WHEN status = 1 THEN echo END AS added_values
FROM outcomes
WHERE action = 'bucket-add'
