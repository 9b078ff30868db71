count(*) FILTER (error_id IS DISTINCT FROM 'ACTION_UNKNOWN_ACTION_TYPE') AS requests,
count(error_id) AS errors,
count(*) FILTER (action = 'bucket-add' AND error_id IS NULL) AS add_success,
count(*) FILTER (action = 'bucket-delete' AND error_id IS NULL) AS delete_success,
count(*) FILTER (action = 'bucket-replace' AND error_id IS NULL) AS replace_success,
count(*) FILTER (action = 'bucket-add' AND error_id = 'ACTION_BUCKET_SQL_BUCKET_ERROR')
    AS add_failure,
count(*) FILTER (action = 'bucket-delete' AND error_id = 'ACTION_BUCKET_SQL_BUCKET_ERROR')
    AS delete_failure,
count(*) FILTER (action = 'bucket-replace' AND error_id = 'ACTION_BUCKET_SQL_BUCKET_ERROR')
    AS replace_failure
