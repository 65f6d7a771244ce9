SELECT
    role,
    (row_number() OVER (PARTITION BY role ORDER BY n_films DESC, person))::INT AS rank,
    person,
    n_films,
    n_films / n_filled AS share
FROM (SELECT role, person, count(*) AS n_films FROM person_roles GROUP BY ALL)
JOIN (SELECT role, count(DISTINCT page_id) AS n_filled FROM person_roles GROUP BY ALL) USING (role)
QUALIFY rank <= 50
