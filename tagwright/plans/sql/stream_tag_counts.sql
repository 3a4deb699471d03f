-- Reference result of the stream_tag_counts job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
),
qt AS (
    SELECT DISTINCT question_id, tag
    FROM (SELECT question_id, unnest(string_split(tags, '|')) AS tag FROM cur WHERE tags IS NOT NULL)
)
SELECT tag, count(*) AS n_questions FROM qt GROUP BY tag
