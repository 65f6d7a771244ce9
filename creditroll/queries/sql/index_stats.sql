SELECT *
FROM (SELECT field, term, count(*) AS df FROM build_postings GROUP BY ALL)
JOIN (
    SELECT field, count(DISTINCT page_id) AS n_docs, count(*) / count(DISTINCT page_id) AS avgdl
    FROM build_postings
    GROUP BY ALL) USING (field)
