WITH credits AS (SELECT page_id, person, count(*) OVER (PARTITION BY page_id) AS n_people FROM person_filmography)
SELECT
    a.page_id AS page_id_a,
    b.page_id AS page_id_b,
    count(*)::INT AS n_shared,
    count(*) / (any_value(a.n_people + b.n_people) - count(*)) AS jaccard
FROM credits AS a
JOIN credits AS b ON a.person = b.person AND a.page_id < b.page_id
GROUP BY ALL
HAVING n_shared >= 3 AND jaccard >= 0.5
