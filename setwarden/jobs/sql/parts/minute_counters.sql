minutes AS (
    SELECT to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, {{eight_counts}}
    FROM checked
    GROUP BY ALL
),
minute_counters AS (UNPIVOT minutes ON COLUMNS(* EXCLUDE (window_start)) INTO NAME counter VALUE n)
