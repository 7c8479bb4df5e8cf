-- Each category's 25 most exclusive themes that its rules do not name.
WITH inside AS (
    SELECT category, kind, value, count(*) AS n_inside
    FROM members JOIN article_values USING (gkg_record_id)
    WHERE kind = 'theme'
    GROUP BY ALL
    HAVING n_inside >= 3
)
SELECT category, value AS theme,
    row_number() OVER (PARTITION BY category ORDER BY n_inside / n_articles DESC, n_inside DESC, value)::INT
        AS candidate_rank,
    n_inside, n_articles AS n_total, (n_inside / n_category) / (n_articles / (SELECT count(*) FROM articles)) AS lift
FROM inside
ANTI JOIN category_rules USING (category, kind, value)
JOIN value_counts USING (kind, value)
JOIN (SELECT category, count(*) AS n_category FROM members GROUP BY ALL) USING (category)
QUALIFY candidate_rank <= 25
