-- The members of every category before or after the themeless articles were replaced.
WITH replacements AS (
    FROM relevant
    WHERE reason IS NULL AND row_id IN (SELECT row_id FROM raw_blocks WHERE field_name = 'v2themes')
        AND gkgrecordid IN (SELECT gkg_record_id FROM stored_articles WHERE len(theme_codes) = 0)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY gkgrecordid)
),
new_members AS (
    SELECT DISTINCT category, gkgrecordid AS gkg_record_id, documentidentifier, v2tone, true AS is_new
    FROM replacements JOIN raw_blocks USING (row_id) JOIN category_rules USING (value)
    WHERE (kind, field_name) IN (('theme', 'v2themes'), ('organization', 'v2organizations'))
)
SELECT category, gkg_record_id,
    CASE WHEN via_theme IS NULL THEN 'added' WHEN is_new THEN 'updated'
        WHEN gkg_record_id IN (SELECT gkgrecordid FROM replacements) THEN 'removed' ELSE 'kept' END AS change,
    if(is_new, documentidentifier, url) AS url, if(is_new, v2tone, tone_raw) AS tone_raw
FROM members FULL JOIN new_members USING (category, gkg_record_id) JOIN articles USING (gkg_record_id)
