-- Rows and nulls of every column of the four store tables.
WITH counts AS (
    SELECT 'articles' AS table_name, (SELECT count(*) FROM stored_articles) AS n_rows, *,
        row_number() OVER () AS column_position
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_articles) ON COLUMNS(*))
    UNION ALL
    SELECT 'staging', (SELECT count(*) FROM staging_batch), *, row_number() OVER ()
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM staging_batch) ON COLUMNS(*))
    UNION ALL
    SELECT 'batch_control', (SELECT count(*) FROM batch_control), *, row_number() OVER ()
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM batch_control) ON COLUMNS(*))
    UNION ALL
    SELECT 'daily_control', (SELECT count(*) FROM daily_control), *, row_number() OVER ()
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM daily_control) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, column_position::INT AS column_position,
    name IN ('gkg_record_id', 'month_start', 'day_start') AS is_key, n_rows, n_rows - value AS n_null
FROM counts
