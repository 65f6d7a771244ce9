SELECT request_id, title
FROM title_requests
ANTI JOIN title_directory ON lower(title) = title_key
