WITH {{requests}},
{{effects}},
rendered AS (
    SELECT
        *,
        CASE WHEN status = 1 THEN CASE action
            WHEN 'bucket-add' THEN to_json({
                bucketId: bucket_id, addedCount: inserted, totalCount: size_after, addedValues: echo
            })
            WHEN 'bucket-delete' THEN to_json({
                bucketId: bucket_id, oldValuesCount: size_before, newValuesCount: size_after,
                deletedCount: removed
            })
            ELSE to_json({
                bucketId: bucket_id, oldValuesCount: size_before, newValuesCount: size_after
            })
        END END::VARCHAR AS data,
        to_json({status: 0, errorId: error_id, errorMsg: {{error_message}} })::VARCHAR AS refusal
    FROM outcomes
)
SELECT
    seq,
    CASE status WHEN 1 THEN 200 ELSE 400 END AS http_status,
    error_id,
    data,
    coalesce('{"status":1,"data":' || data || '}', refusal) AS body
FROM rendered
