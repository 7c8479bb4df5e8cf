-- The members of every category under its combined definition.
SELECT category, gkg_record_id,
    CASE WHEN category IN ('mining', 'financial_system') THEN if(n_themes > 0 AND n_organizations > 0, 1, NULL)
        WHEN category NOT IN ('environment', 'corporate_governance') THEN if(n_themes > 0, 1, 2)
        WHEN n_themes > 0 AND n_organizations > 0 THEN 1
        WHEN n_themes > 1 THEN 2 END AS alternative,
    n_themes, n_organizations, published_at, media_outlet, url, tone AS tone_avg
FROM (
    SELECT category, gkg_record_id, count(*) FILTER (kind = 'theme')::INT AS n_themes,
        count(*) FILTER (kind = 'organization')::INT AS n_organizations
    FROM rule_hits GROUP BY ALL
)
JOIN articles USING (gkg_record_id)
WHERE alternative IS NOT NULL
