-- Totals per year and place category.
SELECT
    incident_year,
    location_category,
    count(*) AS incidents,
    sum(arrest_count)::BIGINT AS arrests,
    sum(domestic_violence_count)::BIGINT AS domestic_incidents,
    count(DISTINCT location_key) AS locations,
    count(*) / sum(count(*)) OVER (PARTITION BY incident_year) AS share_of_year
FROM $labelled_facts
GROUP BY incident_year, location_category
