-- Applies the requests in `applied` to the members. A replace touches every value it doesn't list.
mentions AS (
    SELECT env, bucket_id, bucket_value, NULL AS seq, NULL AS ts, true AS present FROM members
    UNION ALL
    SELECT env, bucket_id, unnest(listed), seq, ts, action <> 'bucket-delete' FROM applied
),
touches AS (
    FROM mentions
    UNION ALL
    SELECT env, bucket_id, bucket_value, seq, ts, false
    FROM applied JOIN (SELECT DISTINCT env, bucket_id, bucket_value FROM mentions) USING (env, bucket_id)
    WHERE action = 'bucket-replace' AND NOT list_contains(listed, bucket_value)
),
changes AS (
    FROM touches
    QUALIFY present <> lag(present, 1, false)
        OVER (PARTITION BY env, bucket_id, bucket_value ORDER BY seq NULLS FIRST)
),
final_members AS (
    SELECT env, bucket_id, bucket_value FROM changes GROUP BY ALL HAVING count(*) % 2 = 1
)
