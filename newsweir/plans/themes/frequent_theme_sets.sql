-- Frequent sets, grown one theme at a time inside the articles that contain them.
WITH RECURSIVE uses AS (
    SELECT gkg_record_id, value, (SELECT greatest(5, ceil(count(*) / 200)) FROM articles) AS needed
    FROM article_values
    WHERE kind = 'theme'
    QUALIFY count(*) OVER (PARTITION BY value) >= needed
),
contained AS (
    SELECT gkg_record_id, [value] AS items FROM uses
    UNION ALL
    SELECT gkg_record_id, list_append(items, value)
    FROM contained JOIN uses USING (gkg_record_id)
    WHERE value > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, value) >= needed
)
SELECT array_to_string(items, ';') AS themes, len(items)::INT AS set_size, count(*) AS n_articles,
    count(*) / (SELECT count(*) FROM articles) AS support
FROM contained
WHERE len(items) > 1
GROUP BY items
