SELECT DISTINCT clause_id, page_id, coalesce(boost, 1) AS score
FROM search_clauses
JOIN build_postings USING (field)
WHERE kind = 'range'
    AND (value IS NULL OR if(include_lo IS FALSE, term > lower(value), term >= lower(value)))
    AND (value_to IS NULL OR if(include_hi IS FALSE, term < lower(value_to), term <= lower(value_to)))
