WITH logged AS (
    SELECT DISTINCT
        *,
        MAP {'1': 'title', '2': 'director', '3': 'producer', '4': 'screenplay'}[menu_option] AS chosen
    FROM search_requests),
carried AS (
    SELECT *, last_value(chosen IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY asked_at, request_id) AS latest
    FROM logged)
SELECT
    request_id,
    session_id,
    CASE
        WHEN menu_option = 'q' THEN 'quit'
        WHEN chosen IS NOT NULL THEN 'chosen'
        WHEN latest IS NOT NULL THEN 'carried'
        ELSE 'failed'
    END AS status,
    if(menu_option = 'q', NULL, latest) AS field,
    lower(regexp_replace(trim(query_text, E' \t'), '(?s)^"(.*)"\z', '\1')) AS value
FROM carried
