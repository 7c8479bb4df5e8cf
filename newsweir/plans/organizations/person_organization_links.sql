-- Each organization's five persons with the most joint articles.
SELECT o.value AS organization, p.value AS person,
    row_number() OVER (PARTITION BY o.value ORDER BY count(*) DESC, p.value)::INT AS link_rank,
    count(*) AS n_articles, count(*) / max(p.n_articles) AS person_share,
    min(o.published_at) AS first_seen, max(o.published_at) AS last_seen
FROM article_values AS o
JOIN (FROM article_values JOIN value_counts USING (kind, value)) AS p USING (gkg_record_id)
WHERE o.kind = 'organization' AND p.kind = 'person'
GROUP BY o.value, p.value
HAVING count(*) >= 2
QUALIFY link_rank <= 5
