SELECT
    title_term,
    count(DISTINCT page_id) AS n_films,
    count(DISTINCT lower(title)) AS n_full_titles,
    count(DISTINCT person) FILTER (role = 'director') AS n_directors,
    min(page_id) AS first_page_id
FROM search_documents
LEFT JOIN person_roles USING (page_id)
GROUP BY title_term
HAVING n_films >= 2
