-- Relations that the statements of expected results share.
WITH delivered AS (
    SELECT *, 'feed' AS origin FROM news_feed
    UNION ALL BY NAME
    SELECT *, 'staging' AS origin FROM staging_batch
),
-- Every raw row with what a load needs to know about it. A smaller row_id is a better copy.
raw_rows AS (
    SELECT *,
        date_trunc('month', ingest_date)::DATE AS ingest_month,
        coalesce(contains(v2locations, '#CI#'), false) AS mentions_country,
        coalesce(contains(sourcecommonname, '.cl'), false) AS local_outlet,
        CASE WHEN regexp_full_match(date, '[0-9]{8}([01][0-9]|2[0-3])([0-5][0-9]){2}') AND date[:4] <> '0000'
            THEN try_strptime(date, '%Y%m%d%H%M%S') END AS published_at,
        CASE WHEN gkgrecordid IS NULL THEN 'null_id'
            WHEN date IS NOT NULL AND published_at IS NULL THEN 'bad_date' END AS reason,
        try_cast(regexp_extract(v2tone, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *(,|\z)', 1)
            AS DOUBLE) AS tone_number,
        CASE WHEN abs(tone_number) < 1e20 THEN tone_number END AS tone_avg,
        coalesce(v2themes <> '', false) AS has_themes,
        length(concat(v2themes, v2organizations, v2persons, v2locations))::INT AS content_chars,
        row_number() OVER (
            ORDER BY has_themes DESC, content_chars DESC, date, sourcecollectionidentifier, sourcecommonname,
                documentidentifier, v2tone, v2themes, v2organizations, v2persons, v2locations, amounts, quotations,
                allnames, ingest_date
        ) AS row_id
    FROM delivered
),
feed AS (FROM raw_rows WHERE origin = 'feed'),
relevant AS (FROM feed WHERE mentions_country OR local_outlet),
-- The landed rows that become new articles.
staged_new AS (
    FROM raw_rows
    WHERE origin = 'staging' AND reason IS NULL AND gkgrecordid NOT IN (SELECT gkg_record_id FROM stored_articles)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY gkgrecordid)
),
-- The non-empty pieces of every list field; value is a piece without its final offset.
raw_blocks AS (
    SELECT *, regexp_replace(block, ',[0-9]+\z', '') AS value
    FROM (
        SELECT row_id, field_name, unnest(pieces) AS block, generate_subscripts(pieces, 1)::INT AS mention_index
        FROM (
            SELECT row_id, field_name, list_filter(string_split(text, ';'), lambda piece: piece <> '') AS pieces
            FROM raw_rows
            UNPIVOT (text FOR field_name IN (v2themes, v2organizations, v2persons, v2locations, amounts, allnames))
        )
    )
),
-- Relevant rows by month and by day, with whether a bad copy would be kept and so fail their batch.
batch_rows AS (
    SELECT *, bool_or(is_kept AND reason IS NOT NULL) OVER (PARTITION BY granularity, batch_start) AS batch_fails
    FROM (
        SELECT *, row_id = min(row_id) OVER (PARTITION BY granularity, batch_start, gkgrecordid) AS is_kept
        FROM (SELECT *, unnest(['month', 'day']) AS granularity, unnest([ingest_month, ingest_date]) AS batch_start
            FROM relevant)
    )
),
batch_totals AS (
    SELECT granularity, batch_start, batch_fails, count(*) AS n_rows, count(reason) AS n_bad
    FROM batch_rows GROUP BY ALL
),
months AS (SELECT unnest(generate_series(DATE '2015-02-01', DATE '2020-06-01', INTERVAL 1 MONTH))::DATE AS month_start),
open_days AS (
    SELECT day_start, status
    FROM (SELECT unnest(generate_series(min(day_start), DATE '2020-06-17', INTERVAL 1 DAY))::DATE AS day_start
        FROM daily_control)
    LEFT JOIN daily_control USING (day_start)
    WHERE status IS DISTINCT FROM 'done'
),
articles AS (
    SELECT *, tone_avg::DOUBLE AS tone, published_at::DATE AS published_day,
        date_trunc('month', published_at)::DATE AS month_start, year(published_at)::INT AS published_year
    FROM stored_articles
),
-- Each article's distinct list entries; article_values leaves out the empty ones.
article_entries AS (
    SELECT gkg_record_id, 'theme' AS kind, unnest(theme_codes) AS value FROM articles
    UNION SELECT gkg_record_id, 'organization', unnest(organization_names) FROM articles
    UNION SELECT gkg_record_id, 'person', unnest(person_names) FROM articles
    UNION SELECT gkg_record_id, 'location', unnest(location_mentions).name FROM articles
),
article_values AS (
    SELECT gkg_record_id, kind, value, media_outlet, tone, published_at, published_day, month_start, published_year
    FROM article_entries JOIN articles USING (gkg_record_id)
    WHERE value <> ''
),
value_counts AS (SELECT kind, value, count(*) AS n_articles FROM article_values GROUP BY ALL),
categories AS (SELECT DISTINCT category FROM category_rules),
rule_hits AS (
    SELECT DISTINCT * FROM article_entries JOIN category_rules USING (kind, value)
    WHERE kind IN ('theme', 'organization')
),
members AS (
    SELECT category, gkg_record_id, bool_or(kind = 'theme') AS via_theme,
        bool_or(kind = 'organization') AS via_organization
    FROM rule_hits GROUP BY ALL
)
