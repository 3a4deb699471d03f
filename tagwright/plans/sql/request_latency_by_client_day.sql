-- Reference result of the request_latency_by_client_day job, for DuckDB over the source tables.
WITH r AS (
    SELECT DISTINCT request_id, client_id, sent_at, received_at FROM tag_requests WHERE sent_at IS NOT NULL
),
l AS (
    SELECT client_id, (received_at AT TIME ZONE 'UTC')::DATE AS day,
           (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lag
    FROM r
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, day ORDER BY lag) AS pos,
           count(*) OVER (PARTITION BY client_id, day) AS n
    FROM l
)
SELECT client_id, day, n AS n_requests,
       max(lag) FILTER (WHERE pos = (n + 1) // 2) AS p50_lag_seconds,
       max(lag) FILTER (WHERE pos = (95 * n + 99) // 100) AS p95_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS n_late
FROM p GROUP BY client_id, day, n
