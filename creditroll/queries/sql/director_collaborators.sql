SELECT director, person, role, count(*) AS n_films, count(*) / any_value(n_directed) AS share
FROM (
    SELECT page_id, person AS director, count(*) OVER (PARTITION BY person) AS n_directed
    FROM person_roles
    WHERE role = 'director')
JOIN person_roles USING (page_id)
WHERE person != director
GROUP BY ALL
HAVING count(*) >= 2
