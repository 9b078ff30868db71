-- In the layout, a space stands for any amount of JSON white space.
matched AS (
    SELECT DISTINCT
        * EXCLUDE (body),
        regexp_extract(
            body,
            replace(
                '(?s)\A \{ "status" : (?:0 , "errorId" : "([A-Z_]+)" , "errorMsg" : ".*"'
                || '|1 , "data" : \{ "bucketId" : (-?\d+) , '
                || '(?:"addedCount" : (-?\d+) , "totalCount" : (-?\d+) , "addedValues" : \[.*\]'
                || '|"oldValuesCount" : (-?\d+) , "newValuesCount" : (-?\d+)'
                || '(?: , "deletedCount" : (-?\d+))?) ,? \}) \} \z',
                ' ', '[ \t\r\n]*'
            ),
            ['error', 'bucket', 'added', 'total', 'before', 'after', 'deleted']
        ) AS found
    FROM response_log
),
classified AS (
    SELECT
        *,
        [found.bucket, found.added, found.total, found.before, found.after, found.deleted] AS texts,
        CASE
            WHEN list_bool_or([text <> '' AND try_cast(text AS BIGINT) IS NULL FOR text IN texts])
                THEN 'unreadable'
            WHEN found.error <> '' THEN 'error'
            WHEN found.added <> '' THEN 'add'
            WHEN found.deleted <> '' THEN 'delete'
            WHEN found.before <> '' THEN 'replace'
            ELSE 'unreadable'
        END AS kind
    FROM matched
),
answers AS (
    SELECT
        * EXCLUDE (found, texts, numbers),
        numbers[1] AS bucket_id,
        numbers[2] AS added_count,
        numbers[3] AS total_count,
        numbers[4] AS old_values_count,
        numbers[5] AS new_values_count,
        numbers[6] AS deleted_count,
        nullif(found.error, '') AS error_id
    FROM (
        SELECT *, CASE WHEN kind <> 'unreadable' THEN try_cast(texts AS BIGINT[]) END AS numbers
        FROM classified
    )
)
