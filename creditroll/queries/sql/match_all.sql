SELECT clause_id, unnest((SELECT list(page_id) FROM combine_packed_csv)) AS page_id, coalesce(boost, 1) AS score
FROM search_clauses
WHERE kind = 'all'
