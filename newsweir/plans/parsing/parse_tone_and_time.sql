-- Time, tone and quotations of every feed row.
SELECT gkgrecordid, published_at, tone_avg, v2tone AS tone_raw, nullif(quotations, '') AS mentioned_quotes FROM feed
