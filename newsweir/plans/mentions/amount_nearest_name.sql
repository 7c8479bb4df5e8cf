-- Every amount compared with every name of its article.
SELECT a.gkg_record_id, mention_index, entry.amount::DOUBLE AS amount, entry.object, named.name AS nearest_name,
    abs(named.char_offset::BIGINT - entry.char_offset)::INT AS distance
FROM (
    SELECT gkg_record_id, unnest(mentioned_amounts) AS entry,
        generate_subscripts(mentioned_amounts, 1)::INT AS mention_index
    FROM articles
) AS a
LEFT JOIN (SELECT gkg_record_id, unnest(additional_names) AS named FROM articles) AS n
    ON a.gkg_record_id = n.gkg_record_id AND named.name <> ''
    AND abs(named.char_offset::BIGINT - entry.char_offset) <= 300
WHERE entry.amount IS NOT NULL AND entry.char_offset IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY a.gkg_record_id, mention_index ORDER BY distance, named.char_offset, named.name
) = 1
