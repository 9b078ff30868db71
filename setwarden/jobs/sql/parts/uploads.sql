uploads AS (
    SELECT DISTINCT upload_id, lower(action) AS action, env, bucket_id, bucket_value
    FROM staged_values
    WHERE lower(action) IN ('bucket-add', 'bucket-delete', 'bucket-replace')
        AND env IN ('prod', 'dev') AND bucket_id IS NOT NULL AND bucket_value IS NOT NULL
),
adds AS (SELECT DISTINCT env, bucket_id, bucket_value FROM uploads WHERE action = 'bucket-add'),
deletes AS (SELECT DISTINCT env, bucket_id, bucket_value FROM uploads WHERE action = 'bucket-delete'),
replacements AS (
    FROM uploads
    WHERE action = 'bucket-replace'
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY env, bucket_id)
)
