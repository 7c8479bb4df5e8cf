-- Pairs of themes that share at least two articles.
WITH uses AS (FROM article_values JOIN value_counts USING (kind, value) WHERE kind = 'theme')
SELECT a.value AS theme_a, b.value AS theme_b, count(*) AS n_both, a.n_articles AS n_a, b.n_articles AS n_b,
    count(*) * (SELECT count(*) FROM articles) / (n_a * n_b) AS lift, count(*) / (n_a + n_b - count(*)) AS jaccard
FROM uses AS a JOIN uses AS b ON a.gkg_record_id = b.gkg_record_id AND a.value < b.value
GROUP BY theme_a, theme_b, n_a, n_b
HAVING n_both >= 2
