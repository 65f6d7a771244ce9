SELECT page_id, pos, title, actor, character_name
FROM extract_cast_mentions
JOIN filter_by_infobox USING (page_id)
WHERE pos <= 10
