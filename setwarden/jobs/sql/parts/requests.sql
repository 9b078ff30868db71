incoming AS (
    SELECT seq, ts, action, params['bucket_id'] AS bucket_id_raw, params['isdev'] AS isdev_raw, payload
    FROM requests
),
{{judged}}
