-- The fact by calendar year, district and place category.
SELECT
    year_number,
    district_name,
    location_category,
    count(*) AS incidents,
    sum(arrest_count)::BIGINT AS arrests,
    sum(domestic_violence_count)::BIGINT AS domestic_incidents,
    count(*) FILTER (crime_category = 'Violent Crime') AS violent_incidents,
    arrests / incidents AS arrest_rate
FROM $labelled_facts
GROUP BY year_number, district_name, location_category
