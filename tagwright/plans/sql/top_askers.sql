-- Reference result of the top_askers job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
),
snap AS (
    SELECT * FROM cur
    WHERE answer_count > 0 AND score > 3 AND creation_date >= TIMESTAMPTZ '2022-06-10 00:00:00+00'
),
per AS (
    SELECT owner_user_id, count(*) AS n_questions, count(*) FILTER (WHERE c.answer_count > 0) AS n_answered,
           count(s.question_id) AS n_kept
    FROM cur c LEFT JOIN (SELECT question_id FROM snap) s USING (question_id)
    WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
),
r AS (SELECT row_number() OVER (ORDER BY n_questions DESC, owner_user_id) AS rank, * FROM per)
SELECT rank::INTEGER AS rank, owner_user_id, n_questions, n_answered, n_kept, n_questions / (SELECT count(*) FROM cur) AS share
FROM r WHERE rank <= 20
