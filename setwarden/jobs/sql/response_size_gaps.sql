WITH {{logged_answers}}
SELECT
    response_id, env, bucket_id,
    lag(response_id) OVER in_order AS previous_id,
    lag(coalesce(total_count, new_values_count)) OVER in_order AS expected_size,
    coalesce(total_count - added_count, old_values_count) AS found_size
FROM answers
WHERE env IS NOT NULL AND kind IN ('add', 'delete', 'replace')
WINDOW in_order AS (PARTITION BY env, bucket_id ORDER BY response_id)
QUALIFY expected_size <> found_size
