SELECT
    page_id,
    title,
    coalesce(nullif(trim(split_part(lower(title), '(', 1), ' '), ''), lower(title)) AS title_term,
    string_agg(name, '; ' ORDER BY pos) FILTER (role = 'director') AS director,
    string_agg(name, '; ' ORDER BY pos) FILTER (role = 'producer') AS producer,
    string_agg(name, '; ' ORDER BY pos) FILTER (role = 'screenplay') AS screenplay,
    string_agg(name || ' as ' || character_name, '; ' ORDER BY pos) FILTER (role = 'cast') AS movie_cast
FROM combine_packed_csv
LEFT JOIN unpack_records USING (page_id)
GROUP BY page_id, title
