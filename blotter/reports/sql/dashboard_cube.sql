-- Totals for every subset of year, crime category, district and place category.
SELECT
    grouping(incident_year, crime_category, district_name, location_category)::INTEGER AS rolled_up,
    incident_year, crime_category, district_name, location_category,
    count(*) AS incidents,
    sum(arrest_count)::BIGINT AS arrests,
    sum(domestic_violence_count)::BIGINT AS domestic_incidents,
    count(DISTINCT crime_id) AS distinct_incidents
FROM $labelled_facts
GROUP BY CUBE (incident_year, crime_category, district_name, location_category)
HAVING count(*) > 0
