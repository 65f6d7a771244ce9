SELECT try_cast(id AS BIGINT) AS page_id, title, text
FROM packed_films
WHERE regexp_full_match(id, '[0-9]{1,18}') AND title != '' AND text != ''
QUALIFY row_number() OVER (PARTITION BY try_cast(id AS BIGINT) ORDER BY text DESC, title DESC) = 1
