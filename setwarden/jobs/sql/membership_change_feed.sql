WITH {{requests}},
applied AS (FROM accepted),
{{replay}}
SELECT seq, ts, env, bucket_id, bucket_value, if(present, 'inserted', 'deleted') AS change
FROM changes
WHERE seq IS NOT NULL
