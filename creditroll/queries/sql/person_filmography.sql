SELECT
    person,
    page_id,
    title,
    string_agg(role, ',' ORDER BY role) AS roles,
    count(*) OVER (PARTITION BY person) AS n_films
FROM person_roles
JOIN combine_packed_csv USING (page_id)
GROUP BY person, page_id, title
