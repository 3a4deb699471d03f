-- Reference result of the label_balance job, for DuckDB over the source tables.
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
    SELECT question_id, tags, (('0x' || substr(md5('0:' || question_id::VARCHAR), 1, 8))::UBIGINT % 100) < 20 AS held_out
    FROM restricted
),
totals AS (SELECT count(*) FILTER (WHERE NOT held_out) AS n_train, count(*) FILTER (WHERE held_out) AS n_test FROM split),
per AS (
    SELECT tag, count(*) FILTER (WHERE NOT held_out) AS pos_train, count(*) FILTER (WHERE held_out) AS pos_test
    FROM (SELECT held_out, unnest(list_distinct(tags)) AS tag FROM split) GROUP BY tag
)
SELECT tag, n_train, n_test, coalesce(pos_train, 0) AS pos_train, coalesce(pos_test, 0) AS pos_test,
       CASE WHEN n_train > 0 THEN coalesce(pos_train, 0) / n_train END AS share_train,
       CASE WHEN n_test > 0 THEN coalesce(pos_test, 0) / n_test END AS share_test,
       coalesce(pos_train, 0) = 0 OR coalesce(pos_train, 0) = n_train AS constant
FROM top LEFT JOIN per USING (tag) CROSS JOIN totals
