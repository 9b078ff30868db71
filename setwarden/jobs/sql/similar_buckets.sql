WITH {{overlaps}}
SELECT
    env, bucket_a, bucket_b, shared_count,
    size_a + size_b - shared_count AS union_count,
    shared_count / union_count AS similarity
FROM bucket_overlaps
WHERE bucket_a < bucket_b AND 2 * shared_count >= union_count
