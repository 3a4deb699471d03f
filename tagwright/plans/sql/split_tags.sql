-- Reference result of the split_tags job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
),
snap AS (
    SELECT * FROM cur
    WHERE answer_count > 0 AND score > 3 AND creation_date >= TIMESTAMPTZ '2022-06-10 00:00:00+00'
)
SELECT question_id, coalesce(string_split(tags, '|'), []::VARCHAR[]) AS tags FROM snap
