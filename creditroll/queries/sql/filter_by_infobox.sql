SELECT *
FROM flatten_pages
WHERE regexp_matches(
    regexp_replace(text, '(?s)<!--.*?(-->|\z)', '', 'g'),
    '(?i)\{\{[ \t\r\n]*infobox[ \t\r\n]*film[ \t\r\n]*(\||\}\})')
