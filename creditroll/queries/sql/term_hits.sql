SELECT field, term, rank, page_id, score, title, director, producer, screenplay, movie_cast
FROM (
    SELECT *, (row_number() OVER (PARTITION BY field, term ORDER BY round(score, 6) DESC, page_id))::INT AS rank
    FROM score_bm25)
JOIN search_documents USING (page_id)
WHERE rank <= 50
