SELECT request_id, hit.* EXCLUDE (field, term)
FROM resolve_search_requests AS request
JOIN term_hits AS hit ON hit.field = request.field AND hit.term = request.value
