-- The locations, numbered in the order of their values and labelled.
WITH keywords (precedence, words, category) AS (
    VALUES
        (1, 'STREET|SIDEWALK', 'Street/Public Area'),
        (2, 'RESIDENCE|APARTMENT', 'Residential'),
        (3, 'STORE|RESTAURANT', 'Commercial'),
        (4, 'SCHOOL|COLLEGE', 'Educational'),
        (5, 'PARK|BEACH', 'Recreational'),
        (6, '', 'Other')
)
SELECT
    row_number() OVER (ORDER BY place) AS location_key,
    place.* EXCLUDE (latitude, longitude, x_coordinate, y_coordinate),
    (
        SELECT arg_min(category, precedence)
        FROM keywords
        WHERE location_description
            .translate('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            .regexp_matches(words)
    ) AS location_category,
    if(0 IN (place.latitude, place.longitude), NULL, place.latitude) AS latitude,
    if(0 IN (place.latitude, place.longitude), NULL, place.longitude) AS longitude,
    nullif(x_coordinate, 0) AS x_coordinate,
    nullif(y_coordinate, 0) AS y_coordinate,
    ifnull('Beat ' || nullif(beat, '-1'), 'Unknown Beat') AS beat_name,
    ifnull('District ' || nullif(district, '-1'), 'Unknown District') AS district_name,
    ifnull('Ward ' || nullif(ward, '-1'), 'Unknown Ward') AS ward_name,
    true AS has_coordinates
FROM $defaulted_locations AS place
