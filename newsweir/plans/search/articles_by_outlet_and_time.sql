-- The default outlet listing.
SELECT gkg_record_id, published_at, media_type, url, tone AS tone_avg
FROM articles
WHERE media_outlet = 'diarioquelmar.cl.example' AND published_day BETWEEN DATE '2017-01-01' AND DATE '2019-06-30'
