-- Reference result of the owner_top_tags job, for DuckDB over the source tables.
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
n AS (
    SELECT c.owner_user_id, tag, count(*) AS n
    FROM qt JOIN cur c USING (question_id) WHERE c.owner_user_id IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY owner_user_id ORDER BY n DESC, tag) AS rank FROM n)
SELECT owner_user_id, rank::INTEGER AS rank, tag, n FROM r WHERE rank <= 3
