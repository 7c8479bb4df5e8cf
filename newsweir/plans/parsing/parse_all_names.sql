-- Every name block; one without a final offset gives nulls.
SELECT gkgrecordid, mention_index, nullif(value, block) AS name,
    try_cast(regexp_extract(block, ',([0-9]+)\z', 1) AS INT) AS char_offset
FROM feed JOIN raw_blocks USING (row_id)
WHERE field_name = 'allnames'
