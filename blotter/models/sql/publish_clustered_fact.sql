-- What the fact holds for each year.
SELECT
    incident_year,
    count(*) AS fact_rows,
    count(DISTINCT crime_id) AS distinct_incidents,
    count(DISTINCT crime_type_key) AS crime_types,
    count(DISTINCT location_key) AS locations,
    min(incident_date_key) AS first_date_key,
    max(incident_date_key) AS last_date_key,
    sum(arrest_count)::BIGINT AS arrests
FROM $fact_incidents
GROUP BY ALL
