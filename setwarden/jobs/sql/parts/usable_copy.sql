usable_copy AS (
    FROM member_copy
    WHERE env IN ('prod', 'dev') AND bucket_id IS NOT NULL AND bucket_value IS NOT NULL
)
