-- Reference result of the new_tags_by_month job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
),
qt AS (
    SELECT DISTINCT question_id, tag
    FROM (SELECT question_id, unnest(string_split(tags, '|')) AS tag FROM cur WHERE tags IS NOT NULL)
),
first AS (
    SELECT tag, date_trunc('month', min(c.creation_date) AT TIME ZONE 'UTC')::DATE AS month
    FROM qt JOIN cur c USING (question_id) GROUP BY tag
),
per AS (SELECT month, count(*) AS n_new FROM first GROUP BY month)
SELECT month, n_new, (sum(n_new) OVER (ORDER BY month))::BIGINT AS n_total FROM per
