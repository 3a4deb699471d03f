-- Reference result of the tag_hygiene_audit job, for DuckDB over the source tables.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC) AS rn
        FROM question_posts
    ) WHERE rn = 1
),
f AS (
    SELECT question_id,
           tags IS NULL AS null_tags,
           coalesce(list_contains(string_split(tags, '|'), ''), false) AS empty_element,
           coalesce(len(list_distinct(string_split(tags, '|'))) < len(string_split(tags, '|')), false) AS repeated_tag,
           coalesce(len(list_filter(string_split(tags, '|'), lambda t: t <> lower(t))) > 0, false) AS not_lower,
           coalesce(len(list_filter(string_split(tags, '|'), lambda t: regexp_matches(t, '^\s|\s$'))) > 0, false) AS outer_space,
           coalesce(tags IN ('null', 'nan'), false) AS placeholder
    FROM cur
)
SELECT 'null_tags' AS kind, count(*) FILTER (WHERE null_tags) AS n_questions, min(question_id) FILTER (WHERE null_tags) AS first_id FROM f
UNION ALL SELECT 'empty_element', count(*) FILTER (WHERE empty_element), min(question_id) FILTER (WHERE empty_element) FROM f
UNION ALL SELECT 'repeated_tag', count(*) FILTER (WHERE repeated_tag), min(question_id) FILTER (WHERE repeated_tag) FROM f
UNION ALL SELECT 'not_lower', count(*) FILTER (WHERE not_lower), min(question_id) FILTER (WHERE not_lower) FROM f
UNION ALL SELECT 'outer_space', count(*) FILTER (WHERE outer_space), min(question_id) FILTER (WHERE outer_space) FROM f
UNION ALL SELECT 'placeholder', count(*) FILTER (WHERE placeholder), min(question_id) FILTER (WHERE placeholder) FROM f
