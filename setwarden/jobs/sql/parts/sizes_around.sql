{{bucket_sizes}},
effects AS (
    SELECT
        seq,
        coalesce(inserts, 0) AS inserted,
        coalesce(removals, 0) AS removed,
        coalesce(size, 0)
            + sum(inserted - removed) OVER (PARTITION BY env, bucket_id ORDER BY seq)::BIGINT
            AS size_after,
        size_after - inserted + removed AS size_before
    FROM applied
    LEFT JOIN sizes USING (env, bucket_id)
    LEFT JOIN (
        SELECT seq, count(*) FILTER (present) AS inserts, count(*) FILTER (NOT present) AS removals
        FROM changes
        GROUP BY seq
    ) USING (seq)
),
outcomes AS (SELECT *, (error_id IS NULL)::INT AS status FROM checked LEFT JOIN effects USING (seq))
