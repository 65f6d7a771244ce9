SELECT
    field,
    value,
    count(*) AS n_requests,
    count(DISTINCT session_id) AS n_sessions,
    coalesce(array_to_string(any_value(homes), ','), '') AS other_fields
FROM resolve_search_requests
LEFT JOIN (SELECT term AS value, list(field ORDER BY field) AS homes FROM index_stats GROUP BY ALL) USING (value)
WHERE field IS NOT NULL AND value != '' AND NOT coalesce(list_contains(homes, field), false)
GROUP BY field, value
