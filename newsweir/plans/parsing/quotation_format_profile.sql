-- Quotation blocks by their number of fields.
WITH judged AS (
    SELECT gkg_record_id, string_split(block, '|') AS fields,
        regexp_full_match(fields[1], '[0-9]+') AND regexp_full_match(fields[2], '[0-9]+') AS numeric_head,
        len(fields) >= 4 AND try_cast(fields[2] AS BIGINT) = length(array_to_string(fields[4:], '|')) AS length_fits
    FROM (SELECT gkg_record_id, unnest(string_split(mentioned_quotes, '#')) AS block FROM articles)
    WHERE block <> ''
)
SELECT len(fields)::INT AS n_fields, count(*) AS n_blocks, count(DISTINCT gkg_record_id) AS n_articles,
    count(*) FILTER (numeric_head) AS n_numeric_head, count(*) FILTER (numeric_head AND length_fits) AS n_length_fits
FROM judged
GROUP BY ALL
