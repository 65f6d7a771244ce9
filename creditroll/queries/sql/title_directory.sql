SELECT lower(title) AS title_key, max(page_id) AS page_id
FROM filter_by_infobox
GROUP BY ALL
