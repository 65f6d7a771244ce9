SELECT
    request_id,
    request.field,
    count(rank)::INT AS n_hits,
    arg_min(page_id, rank) AS best_page_id,
    arg_min(title, rank) AS best_title
FROM resolve_search_requests AS request
LEFT JOIN term_hits AS hit ON hit.field = request.field AND hit.term = request.value
WHERE status = 'chosen'
GROUP BY ALL
