WITH {{requests}},
applied AS (FROM accepted),
{{replay}},
misses AS (
    SELECT *, {{trimmed_lower_text}} AS loose_key
    FROM (
        SELECT seq, env, bucket_id, bucket_value AS text
        FROM listings ANTI JOIN changes USING (seq, bucket_value)
        WHERE action = 'bucket-delete'
    )
),
spellings AS (
    SELECT *, {{trimmed_lower_text}} AS loose_key FROM (SELECT *, bucket_value AS text FROM changes)
)
SELECT misses.seq, env, bucket_id, misses.text AS requested_value, spellings.text AS stored_value
FROM misses JOIN spellings USING (env, bucket_id, loose_key)
WHERE spellings.seq IS NULL OR spellings.seq <= misses.seq
GROUP BY ALL
HAVING count(*) % 2 = 1
