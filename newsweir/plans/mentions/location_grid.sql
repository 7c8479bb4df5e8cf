-- Mentions and articles per one-degree cell.
WITH points AS (
    SELECT floor(place.lat)::INT AS cell_lat, floor(place.long)::INT AS cell_long, place.name, gkg_record_id, tone
    FROM (SELECT *, unnest(location_mentions) AS place FROM articles)
    WHERE place.location_type > 1 AND abs(place.lat) <= 90 AND abs(place.long) <= 180
)
SELECT cell_lat, cell_long, count(*) AS n_mentions, count(DISTINCT gkg_record_id) AS n_articles,
    avg(tone) FILTER (repeat = 1) AS mean_tone, first(name ORDER BY n_named DESC, name) FILTER (name <> '') AS top_name
FROM (
    SELECT *, count(*) OVER (PARTITION BY cell_lat, cell_long, name) AS n_named,
        row_number() OVER (PARTITION BY cell_lat, cell_long, gkg_record_id) AS repeat
    FROM points
)
GROUP BY ALL
