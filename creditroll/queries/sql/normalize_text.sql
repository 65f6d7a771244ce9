SELECT page_id, regexp_replace(lower(text), '[^a-z0-9()*=|]+', ' ', 'g') AS normalized
FROM flatten_pages
