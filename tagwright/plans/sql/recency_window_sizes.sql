-- Reference result of the recency_window_sizes job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
),
w AS (SELECT * FROM (VALUES (30), (90), (180), (365), (600), (1000)) t(days))
SELECT days::INTEGER AS days,
       (SELECT count(*) FROM cur WHERE creation_date >= (DATE '2024-01-31' - days::INTEGER)::TIMESTAMP AT TIME ZONE 'UTC') AS n_recent,
       (SELECT count(*) FROM cur WHERE creation_date >= (DATE '2024-01-31' - days::INTEGER)::TIMESTAMP AT TIME ZONE 'UTC'
            AND answer_count > 0 AND score > 3) AS n_kept
FROM w
