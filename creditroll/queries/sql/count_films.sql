SELECT
    (SELECT count(*) FROM wiki_pages) AS n_pages,
    (SELECT count(*) FROM flatten_pages) AS n_complete,
    (SELECT count(*) FROM filter_by_infobox) AS n_films
