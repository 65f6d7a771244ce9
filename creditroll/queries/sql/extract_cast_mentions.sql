SELECT
    page_id,
    (place - 1)::INT AS pos,
    split_part(phrase, ' as ', 1) AS actor,
    split_part(phrase, ' as ', 2) AS character_name
FROM (
    SELECT page_id, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS place
    FROM (
        SELECT page_id, regexp_extract_all(
            regexp_replace(text, '[[:^alnum:]]+', ' ', 'g'),
            '(?:[[:upper:]][[:alpha:]]* ){2}as(?: [[:upper:]][[:alpha:]]*){2}') AS phrases
        FROM filter_by_infobox))
