calls AS (
    SELECT DISTINCT
        *,
        regexp_replace(uri, '\A[A-Za-z][A-Za-z0-9+.-]*://[^/?]*', '') AS target,
        nullif(regexp_extract(target, '\A/admin/actions/([^/?]+)', 1), '') AS segment
    FROM call_log
),
queries AS (
    SELECT
        *,
        list_filter(
            [
                [
                    {{decoded_text}}
                    FOR text IN [split_part(pair, '=', 1), regexp_extract(pair, '(?s)=(.*)', 1)]
                ]
                FOR pair IN string_split(regexp_extract(target, '(?s)\?(.*)', 1), '&')
            ],
            lambda entry: list_count(entry) = 2
        ) AS entries
    FROM calls
    WHERE segment IS NOT NULL
),
incoming AS (
    SELECT
        call_id AS seq,
        ts,
        ([{{decoded_text}} FOR text IN [replace(segment, '+', '%2B')]])[1] AS action,
        ([entry[2] FOR entry IN entries IF entry[1] = 'bucket_id'])[1] AS bucket_id_raw,
        ([entry[2] FOR entry IN entries IF entry[1] = 'isdev'])[1] AS isdev_raw,
        body AS payload
    FROM queries
),
{{judged}}
