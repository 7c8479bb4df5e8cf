-- Organizations by their distance from each category's list, one layer at a time.
WITH RECURSIVE uses AS (FROM article_values WHERE kind = 'organization'),
links AS (
    SELECT a.value AS organization, b.value AS partner
    FROM uses AS a JOIN uses AS b USING (gkg_record_id)
    GROUP BY ALL
    HAVING count(*) >= 2
),
reached(category, organization, hops, origin) USING KEY (category, organization) AS (
    SELECT DISTINCT category, value, 0, value FROM category_rules JOIN uses USING (kind, value)
    UNION ALL
    SELECT frontier.category, partner, min(frontier.hops) + 1, min(frontier.origin)
    FROM reached AS frontier
    JOIN links USING (organization)
    ANTI JOIN recurring.reached AS seen ON seen.category = frontier.category AND seen.organization = partner
    GROUP BY ALL
)
FROM reached
