-- Reference result of the current_question_versions job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
),
nv AS (SELECT question_id, count(DISTINCT last_activity_date)::INTEGER AS n_versions FROM question_posts GROUP BY question_id)
SELECT question_id, title, body, tags, answer_count, score, view_count, creation_date, last_activity_date,
       owner_user_id, n_versions
FROM cur JOIN nv USING (question_id)
