-- Malformed blocks per year and field.
WITH judged AS (
    SELECT row_id, year(ingest_date)::INT AS ingest_year, field_name,
        CASE field_name
            WHEN 'v2locations' THEN len(string_split(block, '#')) = 9 AND regexp_matches(block, '#[0-9]+\z')
            WHEN 'amounts' THEN regexp_full_match(block, '(?s)[0-9.]+,.*,[0-9]+')
            ELSE value <> block
        END AS fits
    FROM feed JOIN raw_blocks USING (row_id)
)
SELECT ingest_year, field_name, count(*) AS n_blocks, count(*) FILTER (NOT fits) AS n_malformed,
    count(DISTINCT row_id) FILTER (NOT fits) AS n_rows_affected, n_malformed / n_blocks AS malformed_share
FROM judged
GROUP BY ingest_year, field_name
