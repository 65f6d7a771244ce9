SELECT field, term, page_id, dl, df, n_docs, title
FROM build_postings
JOIN index_stats USING (field, term)
JOIN combine_packed_csv USING (page_id)
