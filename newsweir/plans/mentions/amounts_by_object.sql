-- Amounts per thing counted and year.
SELECT object_name, published_year, count(*) AS n_mentions, count(DISTINCT gkg_record_id) AS n_articles,
    min(amount) AS min_amount, median(amount) AS median_amount, max(amount) AS max_amount, sum(amount) AS total_amount
FROM (
    SELECT gkg_record_id, published_year, trim(lower(entry.object), ' ') AS object_name, entry.amount::DOUBLE AS amount
    FROM (SELECT *, unnest(mentioned_amounts) AS entry FROM articles WHERE published_at IS NOT NULL)
)
WHERE amount IS NOT NULL AND object_name <> ''
GROUP BY ALL
