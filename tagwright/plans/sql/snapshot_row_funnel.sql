-- Reference result of the snapshot_row_funnel job, for DuckDB over the source tables.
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
freq AS (
    SELECT tag, count(*) AS n
    FROM (SELECT unnest(string_split(tags, '|')) AS tag FROM snap WHERE tags IS NOT NULL)
    GROUP BY tag
),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, tag) AS rank, tag, n FROM freq),
top AS (SELECT * FROM ranked WHERE rank <= 50),
toplist AS (SELECT list(tag) AS l FROM top),
labelled AS (
    SELECT question_id, list_filter(string_split(tags, '|'), lambda t: list_contains(tl.l, t)) AS tags
    FROM snap CROSS JOIN toplist tl WHERE tags IS NOT NULL
),
restricted AS (SELECT * FROM labelled WHERE len(tags) > 0),
split AS (
    SELECT (('0x' || substr(md5('0:' || question_id::VARCHAR), 1, 8))::UBIGINT % 100) < 20 AS held_out FROM restricted
),
raw AS (SELECT count(*) AS n FROM question_posts),
steps AS (
    SELECT 1 AS step_no, 'raw' AS step, (SELECT n FROM raw) AS n_rows
    UNION ALL SELECT 2, 'current', (SELECT count(*) FROM cur)
    UNION ALL SELECT 3, 'quality', (SELECT count(*) FROM cur WHERE answer_count > 0 AND score > 3)
    UNION ALL SELECT 4, 'recent', (SELECT count(*) FROM snap)
    UNION ALL SELECT 5, 'labelled', (SELECT count(*) FROM restricted)
    UNION ALL SELECT 6, 'train', (SELECT count(*) FROM split WHERE NOT held_out)
    UNION ALL SELECT 7, 'test', (SELECT count(*) FROM split WHERE held_out)
)
SELECT step_no::INTEGER AS step_no, step, n_rows, n_rows / (SELECT n FROM raw) AS share FROM steps
