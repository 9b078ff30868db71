WITH {{requests}},
numbered AS (
    SELECT seq, action, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS text
    FROM checked
    WHERE error_id = 'ACTION_BUCKET_SQL_BUCKET_ERROR'
),
line_tokens AS (
    SELECT * REPLACE ({{trimmed_lower_text}} AS text), numbered.text AS raw_line FROM numbered
),
line_values AS (SELECT *, {{decoded_text}} AS value FROM line_tokens)
SELECT seq, line_no, raw_line, if(value IS NULL, 'malformed_escape', 'collision') AS reason
FROM line_values
QUALIFY value IS NULL
    OR action = 'bucket-replace' AND count(DISTINCT text) OVER (PARTITION BY seq, value) > 1
