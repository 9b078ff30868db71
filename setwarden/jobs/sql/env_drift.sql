WITH placed AS (
    SELECT bucket_id, bool_or(env = 'prod') AS in_prod, bool_or(env = 'dev') AS in_dev
    FROM members
    WHERE env IN ('prod', 'dev')
    GROUP BY bucket_id, bucket_value
)
SELECT
    bucket_id,
    count(*) FILTER (in_prod AND in_dev) AS shared_count,
    count(*) FILTER (NOT in_dev) AS prod_only_count,
    count(*) FILTER (NOT in_prod) AS dev_only_count,
    CASE
        WHEN NOT bool_or(in_dev) THEN 'prod_only'
        WHEN NOT bool_or(in_prod) THEN 'dev_only'
        WHEN bool_and(in_prod AND in_dev) THEN 'equal'
        ELSE 'different'
    END AS state
FROM placed
GROUP BY bucket_id
