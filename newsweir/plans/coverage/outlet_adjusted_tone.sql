-- Each article's tone among those of its outlet and year.
SELECT gkg_record_id, media_outlet, count(*) OVER peers AS n_peers, avg(tone) OVER peers AS peer_mean,
    CASE WHEN min(tone_avg) OVER peers < max(tone_avg) OVER peers
        THEN (tone - peer_mean) / stddev_samp(tone) OVER peers END AS tone_z,
    cume_dist() OVER (peers ORDER BY tone_avg) AS tone_percentile
FROM articles
WHERE media_outlet IS NOT NULL AND published_at IS NOT NULL AND tone_avg IS NOT NULL
WINDOW peers AS (PARTITION BY media_outlet, published_year)
