SELECT *, (count(*) OVER (PARTITION BY field, page_id))::INT AS dl
FROM (
    SELECT 'title' AS field, title_term AS term, page_id
    FROM search_documents
    UNION
    SELECT if(role = 'cast', 'movie_cast', role), lower(name), page_id
    FROM unpack_records
    WHERE role IN ('director', 'producer', 'screenplay', 'cast'))
