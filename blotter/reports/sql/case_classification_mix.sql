-- The fact rows of each year under every classification that their case has.
SELECT
    incident_year,
    case_classification,
    count(*) AS incidents,
    count(DISTINCT crime_id) AS distinct_incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY incident_year) AS share_of_year
FROM $fact_incidents
JOIN (SELECT DISTINCT case_key, case_classification FROM $dim_case) USING (case_key)
GROUP BY incident_year, case_classification
