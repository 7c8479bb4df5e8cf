-- The entries of the three mention lists, flat.
SELECT gkg_record_id, 'location' AS kind, generate_subscripts(location_mentions, 1)::INT AS mention_index,
    unnest(location_mentions).name AS text, unnest(location_mentions).char_offset AS char_offset
FROM articles
UNION ALL
SELECT gkg_record_id, 'amount', generate_subscripts(mentioned_amounts, 1)::INT,
    unnest(mentioned_amounts).object, unnest(mentioned_amounts).char_offset
FROM articles
UNION ALL
SELECT gkg_record_id, 'name', generate_subscripts(additional_names, 1)::INT,
    unnest(additional_names).name, unnest(additional_names).char_offset
FROM articles
