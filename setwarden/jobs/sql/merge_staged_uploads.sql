WITH {{uploads}},
applied AS (
    SELECT
        row_number() OVER (
            ORDER BY upload_id, action <> 'bucket-replace', action = 'bucket-delete'
        ) AS seq,
        NULL AS ts, action, env, bucket_id, list(bucket_value) AS listed
    FROM uploads
    GROUP BY upload_id, action, env, bucket_id
),
{{replay}}
SELECT *, 'inserted' AS change FROM (FROM final_members EXCEPT FROM members)
UNION ALL
SELECT *, 'deleted' FROM (FROM members EXCEPT FROM final_members)
