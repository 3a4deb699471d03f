-- Reference result of the binarize_tags job, for DuckDB over the source tables.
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
classes AS (SELECT list_sort(l) AS c FROM toplist)
SELECT question_id, classes.c AS classes,
       list_transform(classes.c, lambda k: list_contains(tags, k)::INTEGER) AS labels
FROM restricted CROSS JOIN classes
