WITH {{requests}},
{{answered_lookups}},
decisions AS (
    SELECT
        lookup_id,
        max(seq) AS deciding_seq,
        arg_max(action <> 'bucket-delete' AND list_contains(listed, bucket_value), seq) AS is_put
    FROM answered JOIN accepted USING (env, bucket_id)
    WHERE accepted.ts <= answered.ts AND bucket_value IS NOT NULL
        AND (action = 'bucket-replace' OR list_contains(listed, bucket_value))
    GROUP BY lookup_id
)
SELECT
    lookup_id,
    CASE WHEN ts IS NOT NULL AND env IS NOT NULL AND bucket_id IS NOT NULL AND bucket_value IS NOT NULL
        THEN coalesce(is_put, is_hit) END AS is_member,
    deciding_seq
FROM answered LEFT JOIN decisions USING (lookup_id)
