-- The store after its themeless articles were replaced by copies with themes.
WITH candidates AS (
    FROM relevant
    JOIN (SELECT row_id, count(DISTINCT value) AS n_themes FROM raw_blocks WHERE field_name = 'v2themes' GROUP BY ALL)
        USING (row_id)
    WHERE reason IS NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY gkgrecordid)
)
SELECT gkg_record_id, gkgrecordid IS NOT NULL AS repaired, if(repaired, documentidentifier, url) AS url,
    if(repaired, v2tone, tone_raw) AS tone_raw, coalesce(n_themes, len(theme_codes))::INT AS n_themes
FROM stored_articles LEFT JOIN candidates ON gkgrecordid = if(len(theme_codes) = 0, gkg_record_id, NULL)
