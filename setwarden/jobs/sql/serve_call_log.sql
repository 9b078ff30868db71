WITH {{calls}},
{{effects}}
SELECT
    call_id,
    CASE status WHEN 1 THEN 200 WHEN 0 THEN 400 ELSE 404 END AS http_status,
    env, action, bucket_id, error_id, size_before, size_after
FROM calls LEFT JOIN outcomes ON seq = call_id
