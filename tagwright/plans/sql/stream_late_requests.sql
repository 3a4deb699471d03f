-- Reference result of the stream_late_requests job, for DuckDB over the source tables.
SELECT DISTINCT request_id, client_id, sent_at, received_at,
       (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lag_seconds
FROM tag_requests
WHERE sent_at IS NULL OR epoch_us(received_at) - epoch_us(sent_at) > 3600000000
