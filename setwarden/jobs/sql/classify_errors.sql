WITH {{requests}}
SELECT seq, ts, action, env, bucket_id, error_id, {{error_message}} AS error_msg
FROM checked
WHERE error_id IS NOT NULL
