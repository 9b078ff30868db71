FROM (
    SELECT
        *,
        unnest([
            CASE WHEN bucket_value = '' THEN 'empty' END,
            CASE WHEN lower(bucket_value) <> bucket_value THEN 'upper_case' END,
            CASE WHEN regexp_matches(bucket_value, '\A[\x00-\x20\xA0]|[\x00-\x20\xA0]\z')
                THEN 'padded' END,
            CASE WHEN regexp_matches(bucket_value, '[\x00-\x1F]') THEN 'control' END,
            CASE WHEN regexp_matches(bucket_value, '%[[:xdigit:]]{2}') THEN 'still_encoded' END
        ]) AS flaw
    FROM members
)
WHERE flaw IS NOT NULL
