-- The domestic incidents and the mean point of each community area.
SELECT
    community_area,
    count(*) AS incidents,
    count(*) FILTER (is_domestic_violence) AS domestic_incidents,
    domestic_incidents / incidents AS domestic_share,
    (rank() OVER (ORDER BY domestic_share DESC))::INTEGER AS domestic_rank,
    avg((was_arrest_made IS TRUE)::INTEGER) FILTER (is_domestic_violence) AS domestic_arrest_rate,
    avg(latitude) FILTER (latitude != 0 AND longitude != 0)::DOUBLE AS mean_latitude,
    avg(longitude) FILTER (latitude != 0 AND longitude != 0)::DOUBLE AS mean_longitude
FROM $valid_rows
GROUP BY community_area
