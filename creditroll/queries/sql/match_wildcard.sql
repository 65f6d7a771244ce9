SELECT DISTINCT clause_id, page_id, coalesce(boost, 1) AS score
FROM (
    SELECT *, '(?s)' || replace(replace(regexp_escape(lower(value)), '\*', '.*'), '\?', '.') AS pattern
    FROM search_clauses
    WHERE kind = 'wildcard')
JOIN build_postings USING (field)
WHERE regexp_full_match(term, pattern)
