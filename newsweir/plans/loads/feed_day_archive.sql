-- Every day of the feed. The second delivery has all rows of the days from its first.
SELECT ingest_date, if(ingest_date >= DATE '2020-05-15', 2, 1) AS delivery, count(*) AS n_rows,
    count(DISTINCT gkgrecordid) AS n_ids, count(*) FILTER (mentions_country OR local_outlet) AS n_relevant,
    sum(strlen(concat(gkgrecordid, date, sourcecollectionidentifier, sourcecommonname, documentidentifier, v2tone,
        v2themes, v2organizations, v2persons, v2locations, amounts, quotations, allnames)))::BIGINT AS text_bytes
FROM feed
GROUP BY ingest_date
