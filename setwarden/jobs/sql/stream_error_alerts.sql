WITH {{requests}}
SELECT
    to_timestamp((floor(epoch(ts) / 300) - steps_back) * 300) AS window_start,
    count(*) AS request_count,
    count(error_id) AS error_count,
    error_count / request_count AS error_rate
FROM (SELECT ts, error_id, unnest([0, 1]) AS steps_back FROM checked)
GROUP BY window_start
HAVING request_count >= 5 AND error_rate > 0.25
