SELECT
    to_timestamp(floor(epoch(window_start) / 3600) * 3600) AS hour_start,
    counter,
    sum(n)::BIGINT AS total,
    count(*) AS flush_count,
    count(DISTINCT node) AS node_count
FROM (SELECT DISTINCT * FROM counter_flushes WHERE n IS NOT NULL)
GROUP BY ALL
