-- Each place with its usual name and position.
WITH points AS (
    FROM (SELECT unnest(location_mentions, recursive := true) FROM articles)
    WHERE country_code <> '' AND feature_id <> '' AND name <> '' AND abs(lat) <= 90 AND abs(long) <= 180
),
usual AS (
    FROM (SELECT country_code, feature_id, name, lat, long, count(*) AS n FROM points GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY country_code, feature_id ORDER BY n DESC, name, lat, long) = 1
)
SELECT country_code, feature_id, usual.name, usual.lat::DOUBLE AS lat, usual.long::DOUBLE AS long,
    count(*) AS n_mentions, n / count(*) AS usual_share,
    greatest(max(points.lat) - min(points.lat), max(points.long) - min(points.long))::DOUBLE AS spread_degrees
FROM points JOIN usual USING (country_code, feature_id)
GROUP BY country_code, feature_id, usual.name, usual.lat, usual.long, n
