WITH {{requests}},
applied AS (
    FROM accepted
    WHERE action <> 'bucket-replace'
        OR list_unique([rtrim({{lower_text}}, ' ') FOR text IN echo]) = len(tokens)
),
mentions AS (
    SELECT *, rtrim({{lower_text}}, ' ') AS match_key
    FROM (
        SELECT env, bucket_id, bucket_value AS text, 0 AS step, 'bucket-add' AS action FROM members
        UNION ALL
        SELECT env, bucket_id, unnest(listed), rank() OVER (ORDER BY seq), action FROM applied
    )
),
lasting AS (
    FROM mentions
    QUALIFY step >= max(if(action = 'bucket-replace', step, 0)) OVER (PARTITION BY env, bucket_id)
        AND step > max(if(action = 'bucket-delete', step, -1))
            OVER (PARTITION BY env, bucket_id, match_key)
)
SELECT env, bucket_id, match_key, first(text ORDER BY step, text) AS bucket_value
FROM lasting
GROUP BY ALL
