-- Reference result of the quarantine_question_rows job, for DuckDB over the source tables.
WITH r AS (
    SELECT *, (row_number() OVER (PARTITION BY question_id, last_activity_date))::INTEGER AS copy,
           max(last_activity_date) OVER (PARTITION BY question_id) AS latest
    FROM question_posts
),
x AS (
    SELECT question_id, last_activity_date, copy,
           CASE WHEN copy > 1 THEN 'duplicate_row'
                WHEN body IS NULL THEN 'null_body'
                WHEN tags IS NULL THEN 'null_tags'
                WHEN answer_count IS NULL THEN 'null_answer_count'
                WHEN score IS NULL THEN 'null_score'
                WHEN list_contains(string_split(tags, '|'), '') THEN 'empty_tag'
                WHEN last_activity_date < latest THEN 'superseded'
           END AS reason
    FROM r
)
SELECT question_id, last_activity_date, copy, reason, reason IS NULL AS accepted FROM x
