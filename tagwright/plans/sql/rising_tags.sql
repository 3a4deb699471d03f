-- Reference result of the rising_tags job, for DuckDB over the source tables.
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
m AS (
    SELECT date_trunc('month', c.creation_date AT TIME ZONE 'UTC')::DATE AS month, tag, count(*) AS n
    FROM qt JOIN cur c USING (question_id) GROUP BY 1, 2
),
g AS (
    SELECT tag,
           coalesce(sum(n) FILTER (WHERE month IN (DATE '2023-11-01', DATE '2023-12-01', DATE '2024-01-01')), 0) AS recent,
           coalesce(sum(n) FILTER (WHERE month IN (DATE '2023-08-01', DATE '2023-09-01', DATE '2023-10-01')), 0) AS prior
    FROM m GROUP BY tag
)
SELECT tag, recent::BIGINT AS recent, prior::BIGINT AS prior, (recent + 1) / (prior + 1) AS growth,
       (row_number() OVER (ORDER BY (recent + 1) / (prior + 1) DESC, recent DESC, tag))::INTEGER AS rank
FROM g WHERE recent > 0 OR prior > 0
