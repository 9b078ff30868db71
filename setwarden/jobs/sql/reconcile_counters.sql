WITH {{logged_answers}},
minutes AS (
    SELECT node, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, {{eight_counts}}
    FROM (
        SELECT node, ts, error_id, if(kind = 'error', lower(action), 'bucket-' || kind) AS action
        FROM answers
        WHERE kind <> 'unreadable'
    )
    GROUP BY ALL
),
from_log AS (UNPIVOT minutes ON COLUMNS(* EXCLUDE (node, window_start)) INTO NAME counter VALUE n),
from_flushes AS (
    SELECT
        node, to_timestamp(floor(epoch(window_start) / 60) * 60) AS window_start, counter,
        sum(n)::BIGINT AS n
    FROM (SELECT DISTINCT * FROM counter_flushes)
    WHERE regexp_full_match(counter, 'requests|errors|(add|delete|replace)_(success|failure)')
    GROUP BY ALL
)
SELECT
    node, window_start, counter,
    coalesce(from_flushes.n, 0) AS flushed,
    coalesce(from_log.n, 0) AS logged
FROM from_flushes FULL JOIN from_log USING (node, window_start, counter)
WHERE flushed <> logged
