-- The ids with several fact rows, and why.
WITH
    matches AS (
        SELECT crime_id, count(*) AS fact_rows, count(DISTINCT location_key) AS locations
        FROM $labelled_facts
        GROUP BY
            crime_id, ifnull(beat, '-1'), ifnull(district, '-1'), ifnull(ward, -1),
            ifnull(community_area, '-1'), location_description, latitude, longitude
    ),
    ids AS (
        SELECT crime_id, sum(fact_rows)::BIGINT AS fact_rows, max(locations) AS max_location_matches
        FROM matches
        GROUP BY ALL
    )
SELECT
    crime_id, fact_rows, valid_rows, max_location_matches,
    CASE
        WHEN valid_rows > 1 AND fact_rows = valid_rows THEN 'repeated_id'
        WHEN valid_rows = 1 THEN 'location'
        ELSE 'both'
    END AS cause
FROM ids JOIN (SELECT crime_id, count(*) AS valid_rows FROM $valid_rows GROUP BY ALL) USING (crime_id)
WHERE fact_rows > 1
