WITH winners AS (
    SELECT edit.*
    FROM page_edits AS edit
    LEFT JOIN wiki_pages AS page ON page.id = edit.page_id
    WHERE coalesce(edited_at > revision[-1].timestamp, true)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY edited_at DESC, rev_id DESC) = 1)
SELECT page_id, title, text, rev_id
FROM winners
WHERE deleted IS NOT TRUE AND title IS NOT NULL AND text IS NOT NULL
UNION ALL
SELECT page_id, title, text, NULL
FROM flatten_pages
ANTI JOIN winners USING (page_id)
