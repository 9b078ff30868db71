WITH {{requests}}
SELECT seq, action, env, bucket_id, bucket_value FROM listings
