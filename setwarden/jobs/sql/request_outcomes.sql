WITH {{requests}},
{{effects}}
SELECT
    seq, ts, env, action, bucket_id, status,
    CASE WHEN action = 'bucket-add' THEN inserted END AS added_count,
    CASE WHEN action = 'bucket-add' THEN size_after END AS total_count,
    CASE WHEN action = 'bucket-add' AND status = 1 THEN echo END AS added_values,
    CASE WHEN action <> 'bucket-add' THEN size_before END AS old_values_count,
    CASE WHEN action <> 'bucket-add' THEN size_after END AS new_values_count,
    CASE WHEN action = 'bucket-delete' THEN removed END AS deleted_count,
    error_id
FROM outcomes
