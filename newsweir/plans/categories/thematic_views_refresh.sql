-- The size of each view before and after the landed batch.
WITH added AS (
    SELECT DISTINCT category, gkgrecordid
    FROM staged_new JOIN raw_blocks USING (row_id) JOIN category_rules USING (value)
    WHERE (kind, field_name) IN (('theme', 'v2themes'), ('organization', 'v2organizations'))
)
SELECT *, n_before + n_added AS n_after
FROM (
    SELECT category, (SELECT count(*) FROM members WHERE members.category = categories.category) AS n_before,
        (SELECT count(*) FROM added WHERE added.category = categories.category) AS n_added
    FROM categories
)
