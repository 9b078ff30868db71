WITH {{requests}}
SELECT
    seq, action, env, bucket_id, has_values,
    action IS NOT NULL AND bucket_id IS NOT NULL AND has_values AS valid
FROM checked
