SELECT
    page_id,
    regexp_replace(page.text, '\[\[(?:[^\[\]]*\|)?([^\[\]|]*)\]\]', '\1', 'g') AS text,
    len(regexp_extract_all(page.text, '\[\[[^\[\]]*\]\]'))::INT AS n_links
FROM flatten_pages AS page
