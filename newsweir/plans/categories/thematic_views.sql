-- The members of every category.
SELECT category, gkg_record_id, via_theme, via_organization, published_at, media_outlet, url, tone AS tone_avg
FROM members JOIN articles USING (gkg_record_id)
