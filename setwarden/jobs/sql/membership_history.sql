WITH {{requests}},
applied AS (FROM accepted),
{{replay}}
SELECT
    env, bucket_id, bucket_value,
    (count(*) FILTER (present) OVER in_order)::INT AS period_no,
    seq AS from_seq,
    ts AS from_ts,
    lead(seq) OVER in_order AS to_seq,
    lead(ts) OVER in_order AS to_ts
FROM changes
WINDOW in_order AS (PARTITION BY env, bucket_id, bucket_value ORDER BY seq NULLS FIRST)
QUALIFY present
