-- Reference result of the tag_cooccurrence job, for DuckDB over the source tables.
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
single AS (SELECT tag, count(*) AS n FROM qt GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
    FROM qt a JOIN qt b ON a.question_id = b.question_id AND a.tag < b.tag
    GROUP BY 1, 2
)
SELECT tag_a, tag_b, n_both, sa.n AS n_a, sb.n AS n_b, n_both / (sa.n + sb.n - n_both) AS jaccard
FROM pairs JOIN single sa ON sa.tag = tag_a JOIN single sb ON sb.tag = tag_b
