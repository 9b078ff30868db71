WITH {{requests}}
SELECT seq, bucket_id_raw, isdev_raw, env, bucket_id FROM checked
