-- Reference result of the scan_questions job, for DuckDB over the source tables.
SELECT question_id, body, answer_count, creation_date, tags, score, title FROM question_posts
