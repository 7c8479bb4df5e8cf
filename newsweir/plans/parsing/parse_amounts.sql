-- Every amount block; one that does not fit gives nulls.
WITH split AS (
    SELECT gkgrecordid, mention_index,
        CASE WHEN regexp_full_match(block, '(?s)[0-9.]+,.*,[0-9]+') THEN string_split(block, ',') END AS pieces,
        try_cast(pieces[1] AS DOUBLE) AS number
    FROM feed JOIN raw_blocks USING (row_id)
    WHERE field_name = 'amounts'
)
SELECT gkgrecordid, mention_index, CASE WHEN number < 1e20 THEN number END AS amount,
    array_to_string(pieces[2:-2], ',') AS object, try_cast(pieces[-1] AS INT) AS char_offset
FROM split
