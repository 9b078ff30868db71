WITH {{requests}},
races AS (
    SELECT lag(seq) OVER in_order AS first_seq, seq AS second_seq, env, bucket_id, action AS last_action
    FROM listings
    WHERE action <> 'bucket-replace'
    WINDOW in_order AS (PARTITION BY env, bucket_id, bucket_value ORDER BY seq)
    QUALIFY action <> lag(action) OVER in_order
        AND abs(epoch_us(ts) - epoch_us(lag(ts) OVER in_order)) <= 120000000
)
SELECT *, count(*) AS value_count FROM races GROUP BY ALL
