SELECT
    bucket_value,
    count(*) FILTER (env = 'prod') AS prod_buckets,
    count(*) FILTER (env = 'dev') AS dev_buckets,
    rank() OVER (ORDER BY prod_buckets DESC) AS place
FROM members
GROUP BY bucket_value
