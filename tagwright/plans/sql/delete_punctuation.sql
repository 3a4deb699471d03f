-- Reference result of the delete_punctuation job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
)
SELECT question_id, translate(title, '!"#$%&''()*+,./:;<=>?@[\]^_`{|}~', '') AS title_clean FROM cur
