SELECT clause_id, page_id, coalesce(boost, 1) * score AS score
FROM search_clauses
JOIN score_bm25 USING (field)
WHERE kind = 'term' AND term = lower(value)
