-- Every location block in nine typed fields.
WITH split AS (
    SELECT gkgrecordid, mention_index, list_resize(string_split(block, '#'), 9, '') AS texts,
        [CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *') THEN try_cast(t AS INT) END FOR t IN texts] AS integers,
        [CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND abs(try_cast(t AS DOUBLE)) < 1e20 THEN try_cast(t AS DOUBLE) END FOR t IN texts] AS numbers
    FROM feed JOIN raw_blocks USING (row_id)
    WHERE field_name = 'v2locations'
)
SELECT gkgrecordid, mention_index, integers[1] AS location_type, texts[2] AS name, texts[3] AS country_code,
    nullif(texts[4], '') AS adm1_code, nullif(texts[5], '') AS adm2_code, numbers[6] AS lat, numbers[7] AS long,
    texts[8] AS feature_id, integers[9] AS char_offset
FROM split
