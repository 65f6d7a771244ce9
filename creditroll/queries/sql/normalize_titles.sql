SELECT
    id AS page_id,
    coalesce(nullif(trim(split_part(lower(title), '(', 1), ' '), ''), lower(title)) AS title_term,
    lower(title) AS title_key
FROM wiki_pages
