-- Reference result of the stream_request_counts_windowed job, for DuckDB over the source tables.
WITH r AS (
    SELECT DISTINCT request_id, client_id, sent_at, received_at FROM tag_requests WHERE sent_at IS NOT NULL
),
w AS (
    SELECT client_id, received_at,
           to_timestamp((epoch_us(sent_at) // 600000000) * 600) AS window_start
    FROM r
)
SELECT client_id, window_start,
       count(*) FILTER (WHERE epoch_us(received_at) <= epoch_us(window_start) + 600000000 + 3600000000) AS n_requests,
       count(*) FILTER (WHERE epoch_us(received_at) > epoch_us(window_start) + 600000000 + 3600000000) AS n_late_dropped
FROM w GROUP BY client_id, window_start
HAVING count(*) FILTER (WHERE epoch_us(received_at) <= epoch_us(window_start) + 600000000 + 3600000000) > 0
