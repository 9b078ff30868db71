WITH {{requests}}
SELECT lookup_id, env, bucket_id, count(*) AS request_count, max(seq) AS last_seq
FROM (SELECT DISTINCT * FROM lookups WHERE bucket_value IS NOT NULL) AS asked
JOIN accepted USING (env, bucket_id)
WHERE epoch_us(asked.ts) - epoch_us(accepted.ts) BETWEEN 0 AND 9999999
    AND (action = 'bucket-replace' OR list_contains(listed, bucket_value))
GROUP BY ALL
