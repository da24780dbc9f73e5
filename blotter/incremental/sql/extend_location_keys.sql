-- The locations of both extracts, those of the earlier one numbered first.
WITH
    earlier AS (WITH raw_incidents AS (FROM prior_incidents) FROM $defaulted_locations),
    later AS (FROM $defaulted_locations)
SELECT row_number() OVER (ORDER BY is_new, place) AS location_key, place.*, is_new, in_use
FROM (
    SELECT
        place,
        place NOT IN (SELECT earlier FROM earlier) AS is_new,
        place IN (SELECT later FROM later) AS in_use
    FROM (FROM earlier UNION FROM later) AS place
)
