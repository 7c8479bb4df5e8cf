-- The shared articles of every two categories.
WITH listed AS (
    SELECT category, list_distinct(list(gkg_record_id)) AS ids FROM categories LEFT JOIN members USING (category)
    GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b, len(a.ids) AS n_a, len(b.ids) AS n_b,
    n_a + n_b - list_unique(a.ids || b.ids)::BIGINT AS n_both, n_both / nullif(n_a + n_b - n_both, 0) AS jaccard
FROM listed AS a JOIN listed AS b ON a.category < b.category
