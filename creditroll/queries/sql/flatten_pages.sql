SELECT id AS page_id, title, revision[-1].text AS text
FROM wiki_pages
WHERE title IS NOT NULL AND revision[-1].text IS NOT NULL
