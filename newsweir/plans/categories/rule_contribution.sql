-- What each rule matches, and what only it matches.
SELECT category, kind, value, count(gkg_record_id) AS n_articles, count(*) FILTER (n_rules = 1) AS n_only,
    CASE WHEN n_articles = 0 THEN 'dead' WHEN n_only = 0 THEN 'redundant' ELSE 'needed' END AS verdict
FROM (SELECT DISTINCT * FROM category_rules WHERE value IS NOT NULL)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY category, gkg_record_id) AS n_rules FROM rule_hits)
    USING (category, kind, value)
GROUP BY category, kind, value
