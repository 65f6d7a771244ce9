WITH records AS (
    SELECT page_id, if(text[1] = '[', regexp_replace(text[2:], '\]\z', ''), text) AS text
    FROM combine_packed_csv),
roles AS (
    SELECT ['director', 'producer', 'screenplay', 'writer', 'story', 'music', 'cinematography', 'editing'] AS known),
crews AS (
    SELECT page_id, split_part(text, '|movie cast|', 1) AS crew, known, unnest(known) AS role
    FROM (SELECT *, (SELECT known FROM roles) AS known FROM records)),
entries AS (
    SELECT page_id, role, list_transform(
        string_split(
            regexp_extract(
                crew, '(?s)(?:^|\|)' || role || '=(.*?)(?:\|(?:' || array_to_string(known, '|') || ')=|\z)', 1),
            ','),
        lambda piece: {name: trim(string_split(rtrim(piece, E'| \t'), '|')[-1], E' \t'), plays: NULL::VARCHAR}) AS found
    FROM crews
    UNION ALL
    SELECT page_id, 'cast', list_transform(
        string_split(regexp_extract(text, '(?s)\|movie cast\|(.*)', 1), ';'),
        lambda entry: {
            name: trim(regexp_extract(entry, '(?s)^(.*?) as ', 1), E' \t'),
            plays: trim(regexp_extract(entry, '(?s) as (.*)', 1), E' \t')})
    FROM records)
SELECT
    page_id,
    role,
    (generate_subscripts(kept, 1) - 1)::INT AS pos,
    unnest(kept).name AS name,
    unnest(kept).plays AS character_name
FROM (SELECT page_id, role, list_filter(found, lambda entry: entry.name != '') AS kept FROM entries)
