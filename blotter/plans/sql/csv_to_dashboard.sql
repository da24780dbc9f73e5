-- Totals per year and category of the star that is built from the CSV lines.
WITH raw_incidents AS (FROM $load_csv_extract)
SELECT
    incident_year,
    crime_category,
    count(*) AS incidents,
    sum(arrest_count)::BIGINT AS arrests,
    sum(domestic_violence_count)::BIGINT AS domestic_incidents,
    count(DISTINCT crime_id) AS distinct_incidents
FROM $labelled_facts
GROUP BY ALL
