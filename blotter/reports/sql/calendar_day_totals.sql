-- Every day of the calendar with its totals.
SELECT
    calendar.*,
    count(crime_id) AS incidents,
    count(*) FILTER (arrest_count = 1) AS arrests,
    count(*) FILTER (domestic_violence_count = 1) AS domestic_incidents
FROM $dim_date AS calendar LEFT JOIN $fact_incidents ON incident_date_key = date_key
GROUP BY ALL
