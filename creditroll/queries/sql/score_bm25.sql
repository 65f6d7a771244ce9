SELECT field, term, page_id, ln(1 + (n_docs - df + 0.5) / (df + 0.5)) / (1 + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
FROM build_postings
JOIN index_stats USING (field, term)
