-- Checks the rows of `incoming` and cleans their payloads.
tokenised AS (
    SELECT
        * EXCLUDE (action),
        action AS raw_action,
        CASE WHEN lower(action) IN ('bucket-add', 'bucket-delete', 'bucket-replace')
            THEN lower(action) END AS action,
        CASE WHEN isdev_raw = '1' THEN 'dev' ELSE 'prod' END AS env,
        CASE WHEN regexp_full_match(bucket_id_raw, '[+-]?[0-9]+')
            THEN try_cast(bucket_id_raw AS BIGINT) END AS bucket_id,
        coalesce(NOT regexp_full_match(payload, '[\r\n]+'), false) AS has_values,
        regexp_split_to_array(regexp_replace(payload, '[\r\n]+\z', ''), '\r\n|\r|\n') AS lines,
        list_distinct([{{trimmed_lower_text}} FOR text IN lines]) AS tokens
    FROM incoming
),
decoded AS (
    SELECT *, list_sort([{{decoded_text}} FOR text IN tokens]) AS echo FROM tokenised
),
checked AS (
    SELECT
        *,
        list_sort(list_distinct(echo)) AS listed,
        CASE
            WHEN action IS NULL THEN 'ACTION_UNKNOWN_ACTION_TYPE'
            WHEN bucket_id IS NULL OR NOT has_values THEN 'ACTION_BUCKET_INVALID_BUCKET_PARAMETERS'
            WHEN list_count(echo) < len(tokens)
                OR action = 'bucket-replace' AND len(listed) < len(tokens)
                THEN 'ACTION_BUCKET_SQL_BUCKET_ERROR'
        END AS error_id
    FROM decoded
),
accepted AS (FROM checked WHERE error_id IS NULL),
listings AS (SELECT seq, ts, action, env, bucket_id, unnest(listed) AS bucket_value FROM accepted)
