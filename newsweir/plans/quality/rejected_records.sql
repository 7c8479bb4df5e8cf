-- The relevant rows that the store cannot take.
SELECT ingest_date, gkgrecordid, date, documentidentifier, reason,
    bool_or(reason IS NULL) OVER (PARTITION BY gkgrecordid) AS has_sound_copy
FROM relevant
QUALIFY reason IS NOT NULL
