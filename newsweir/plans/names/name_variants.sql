-- Spellings grouped by their folded form.
WITH folded AS (
    SELECT gkg_record_id, kind, value AS name, n_articles,
        trim(regexp_replace(
            regexp_replace(translate(lower(value), 'áéíóúüñ', 'aeiouun'), '[\x{300}-\x{36F}]', '', 'g'),
            '[[:space:]]+', ' ', 'g'
        ), ' ') AS folded_name
    FROM article_values JOIN value_counts USING (kind, value)
    WHERE kind IN ('organization', 'person')
)
SELECT DISTINCT kind, name, folded_name, first(name) OVER (alike ORDER BY n_articles DESC, name) AS canonical_name,
    n_articles, count(DISTINCT name) OVER alike AS n_spellings,
    count(DISTINCT gkg_record_id) OVER alike AS group_articles
FROM folded
WHERE folded_name <> ''
WINDOW alike AS (PARTITION BY kind, folded_name)
