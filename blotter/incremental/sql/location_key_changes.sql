-- Each location's number in the earlier and in the current extract.
WITH
    earlier AS (WITH raw_incidents AS (FROM prior_incidents) FROM $defaulted_locations),
    later AS (FROM $defaulted_locations)
SELECT
    earlier_key,
    later_key,
    CASE
        WHEN earlier_key = later_key THEN 'kept'
        WHEN earlier_key != later_key THEN 'renumbered'
        WHEN earlier_key IS NULL THEN 'added'
        ELSE 'dropped'
    END AS change
FROM (SELECT *, row_number() OVER (ORDER BY earlier) AS earlier_key FROM earlier)
NATURAL FULL JOIN (SELECT *, row_number() OVER (ORDER BY later) AS later_key FROM later)
