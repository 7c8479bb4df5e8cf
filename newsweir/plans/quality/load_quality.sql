-- Missing and damaged values per load.
SELECT loaded_at::DATE AS load_day, extraction_batch_id, count(*) AS n_articles,
    min(published_at) AS first_published_at, max(published_at) AS last_published_at,
    count(*) - count(published_at) AS n_undated, count(*) - count(nullif(media_outlet, '')) AS n_without_outlet,
    count(*) - count(tone_avg) AS n_without_tone, count(*) FILTER (len(theme_codes) = 0) AS n_without_themes,
    count(*) FILTER (bad_location OR bad_amount OR bad_name) AS n_with_damaged_mention,
    count(*) FILTER (bad_location) AS n_with_damaged_location, count(*) FILTER (bad_amount) AS n_with_damaged_amount,
    count(*) FILTER (bad_name) AS n_with_damaged_name
FROM (
    SELECT *,
        list_bool_or([
            m.location_type IS NULL OR m.char_offset IS NULL OR (abs(m.lat) <= 90 AND abs(m.long) <= 180) IS NOT TRUE
            FOR m IN location_mentions
        ]) AS bad_location,
        list_bool_or([m.amount IS NULL OR m.char_offset IS NULL FOR m IN mentioned_amounts]) AS bad_amount,
        list_bool_or([m.char_offset IS NULL FOR m IN additional_names]) AS bad_name
    FROM articles
)
GROUP BY load_day, extraction_batch_id
