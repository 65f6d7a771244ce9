SELECT page_id, title, title_term
FROM search_documents
WHERE contains(title_term, 'terminator')
