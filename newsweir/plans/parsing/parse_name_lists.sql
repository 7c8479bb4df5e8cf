-- The distinct values of each feed row's three name lists.
SELECT gkgrecordid, field_name[3:-2] AS kind, value, count(*)::INT AS n_mentions
FROM feed JOIN raw_blocks USING (row_id)
WHERE field_name IN ('v2themes', 'v2organizations', 'v2persons')
GROUP BY row_id, gkgrecordid, field_name, value
