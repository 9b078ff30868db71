CASE
    WHEN action IS NULL THEN 'unknown action type'
    WHEN bucket_id IS NULL THEN 'bucket_id must be a 64-bit integer'
    WHEN NOT has_values THEN 'the payload has no values'
    WHEN list_count(echo) < len(tokens) THEN 'a line has a malformed % escape'
    ELSE 'two different lines decode to the same value'
END
