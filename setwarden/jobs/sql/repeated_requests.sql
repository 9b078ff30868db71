WITH {{requests}},
compared AS (
    SELECT
        *,
        (action, listed) = lag((action, listed)) OVER (PARTITION BY env, bucket_id ORDER BY seq)
            AS repeats
    FROM accepted
),
runs AS (
    SELECT
        *,
        max(seq) FILTER (repeats IS NOT TRUE) OVER (PARTITION BY env, bucket_id ORDER BY seq)
            AS first_seq
    FROM compared
)
SELECT
    seq, env, bucket_id, action, first_seq,
    row_number() OVER (PARTITION BY first_seq ORDER BY seq) AS repeat_no
FROM runs
WHERE repeats
