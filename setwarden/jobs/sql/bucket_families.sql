WITH RECURSIVE {{overlaps}},
links AS (SELECT env, bucket_a, bucket_b FROM bucket_overlaps WHERE 3 * shared_count >= size_a + size_b),
reachable AS (
    FROM links
    UNION
    SELECT links.env, reachable.bucket_a, links.bucket_b
    FROM reachable JOIN links ON (links.env, links.bucket_a) = (reachable.env, reachable.bucket_b)
)
SELECT
    reachable.env,
    bucket_a AS bucket_id,
    min(bucket_b) AS family_id,
    count(DISTINCT bucket_b) AS family_size,
    count(DISTINCT bucket_value) AS family_value_count
FROM reachable JOIN held ON held.env = reachable.env AND held.bucket_id = bucket_b
GROUP BY reachable.env, bucket_a
