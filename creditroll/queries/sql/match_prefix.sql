SELECT DISTINCT clause_id, page_id, coalesce(boost, 1) AS score
FROM search_clauses
JOIN build_postings USING (field)
WHERE kind = 'prefix' AND starts_with(term, lower(value))
