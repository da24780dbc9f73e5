-- Totals per crime category and severity.
SELECT
    crime_category,
    severity_level,
    count(*) AS incidents,
    sum(arrest_count)::BIGINT AS arrests,
    sum(domestic_violence_count)::BIGINT AS domestic_incidents,
    avg(arrest_count) AS arrest_rate,
    count(*) / sum(count(*)) OVER () AS share_of_incidents
FROM $labelled_facts
GROUP BY crime_category, severity_level
