-- Each id's best sound copy from the first month that has one.
SELECT gkgrecordid AS gkg_record_id, ingest_month AS month_start, published_at,
    sourcecollectionidentifier AS media_type, sourcecommonname AS media_outlet, documentidentifier AS url,
    v2tone AS tone_raw, nullif(len(regexp_extract_all(v2locations, '[^;]+')), 0)::INT AS n_locations
FROM relevant
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY gkgrecordid ORDER BY ingest_month, row_id) = 1
