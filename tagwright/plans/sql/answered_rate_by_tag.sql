-- Reference result of the answered_rate_by_tag job, for DuckDB over the source tables.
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
snap AS (
    SELECT question_id FROM cur
    WHERE answer_count > 0 AND score > 3 AND creation_date >= TIMESTAMPTZ '2022-06-10 00:00:00+00'
)
SELECT tag, count(*) AS n_questions, count(*) FILTER (WHERE c.answer_count > 0) AS n_answered,
       count(*) FILTER (WHERE c.answer_count > 0) / count(*) AS answered_share,
       avg(c.score) AS mean_score, count(s.question_id) AS n_kept
FROM qt JOIN cur c USING (question_id) LEFT JOIN snap s USING (question_id)
GROUP BY tag
