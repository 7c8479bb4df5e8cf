-- The articles that the landed batch adds.
WITH sizes AS (
    SELECT row_id,
        count(DISTINCT value) FILTER (field_name = 'v2themes')::INT AS n_themes,
        count(DISTINCT value) FILTER (field_name = 'v2organizations')::INT AS n_organizations,
        count(DISTINCT value) FILTER (field_name = 'v2persons')::INT AS n_persons,
        nullif(count(block) FILTER (field_name = 'v2locations'), 0)::INT AS n_locations,
        nullif(count(block) FILTER (field_name = 'amounts'), 0)::INT AS n_amounts,
        nullif(count(block) FILTER (field_name = 'allnames'), 0)::INT AS n_names
    FROM staged_new LEFT JOIN raw_blocks USING (row_id)
    GROUP BY row_id
)
SELECT gkgrecordid AS gkg_record_id, published_at, sourcecollectionidentifier AS media_type,
    sourcecommonname AS media_outlet, documentidentifier AS url, tone_avg, v2tone AS tone_raw,
    sizes.* EXCLUDE (row_id), nullif(quotations, '') AS mentioned_quotes
FROM staged_new JOIN sizes USING (row_id)
