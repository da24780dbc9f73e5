-- Each dimension's members, with all their rows, in the earlier and in the current extract.
WITH
    earlier AS (WITH raw_incidents AS (FROM prior_incidents) FROM $dimension_members),
    later AS (FROM $dimension_members)
SELECT
    table_name,
    count(*) FILTER (earlier.content IS NULL AND later.content IS NOT NULL) AS added,
    count(*) FILTER (earlier.content IS NOT NULL AND later.content IS NULL) AS removed,
    count(*) FILTER (earlier.content != later.content) AS changed,
    count(*) FILTER (earlier.content = later.content) AS kept
FROM earlier
FULL JOIN later USING (table_name, natural_key)
RIGHT JOIN (VALUES ('dim_date'), ('dim_crime_type'), ('dim_location'), ('dim_case')) AS names (table_name)
    USING (table_name)
GROUP BY table_name
