WITH {{requests}},
{{effects}},
runs AS (SELECT *, max(timezone('UTC', ts)::DATE) OVER (ORDER BY seq) AS run_day FROM outcomes)
SELECT
    run_day,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    count(*) AS request_count,
    count(*) FILTER (status = 1) AS accepted_count,
    (SELECT count(*) FROM members)
        + sum(coalesce(sum(inserted - removed), 0)) OVER (ORDER BY run_day)::BIGINT AS member_count
FROM runs
GROUP BY run_day
