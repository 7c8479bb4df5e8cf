-- The default phrase search.
SELECT gkg_record_id, published_at, media_outlet, url, (len(pieces) - 1)::INT AS n_hits,
    (length(pieces[1]) + 1)::INT AS first_position,
    right(pieces[1], 20) || 'water rights' || left(array_to_string(pieces[2:], 'water rights'), 20) AS snippet
FROM (SELECT *, string_split(mentioned_quotes, 'water rights') AS pieces FROM articles)
WHERE len(pieces) > 1
