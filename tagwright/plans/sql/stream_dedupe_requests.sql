-- Reference result of the stream_dedupe_requests job, for DuckDB over the source tables.
SELECT request_id, client_id, sent_at, received_at, payload, count(*)::INTEGER AS n_copies
FROM tag_requests GROUP BY request_id, client_id, sent_at, received_at, payload
