WITH {{requests}},
intended AS (
    SELECT * REPLACE (if(isdev_raw NOT IN ('0', 'false', ''), 'dev', env) AS env) FROM accepted
),
{{repairs}}
FROM repairs
