-- Reference result of the filter_recent job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
)
SELECT question_id, creation_date FROM cur WHERE creation_date >= TIMESTAMPTZ '2022-06-10 00:00:00+00'
