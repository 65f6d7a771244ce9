SELECT DISTINCT clause_id, page_id, coalesce(boost, 1) AS score
FROM (SELECT * FROM search_clauses WHERE kind = 'regex' AND try(regexp_full_match('', value)) IS NOT NULL)
JOIN build_postings USING (field)
WHERE regexp_full_match(term, value, 's')
