-- Each rule against the curators' last verdicts.
WITH labels AS (
    SELECT gkg_record_id, arg_max(category, review_id) AS label
    FROM article_reviews SEMI JOIN articles USING (gkg_record_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT category, kind, value, count(label) AS n_reviewed, count(*) FILTER (label = category) AS n_agreed
    FROM (SELECT DISTINCT * FROM category_rules WHERE value IS NOT NULL)
    LEFT JOIN rule_hits USING (category, kind, value)
    LEFT JOIN labels USING (gkg_record_id)
    GROUP BY ALL
)
SELECT *, n_agreed / nullif(n_reviewed, 0) AS rule_precision,
    n_agreed / nullif((SELECT count(*) FROM labels WHERE label = judged.category), 0) AS rule_recall
FROM judged
