-- Each crime type's months against the same months a year earlier.
WITH
    dated AS (
        SELECT primary_crime_type, date_trunc('month', incident_date)::DATE AS month_start, crime_id
        FROM $valid_rows
        WHERE incident_date BETWEEN DATE '2010-01-01' AND DATE '2030-12-30'
    ),
    months AS (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
        FROM dated
    ),
    counts AS (
        SELECT primary_crime_type, month_start, count(crime_id) AS incidents
        FROM (FROM (SELECT DISTINCT primary_crime_type FROM dated), months)
        LEFT JOIN dated USING (primary_crime_type, month_start)
        GROUP BY ALL
    )
SELECT
    now.*,
    (sum(now.incidents) OVER (
        PARTITION BY now.primary_crime_type, year(now.month_start) ORDER BY now.month_start
    ))::BIGINT AS year_to_date,
    earlier.incidents AS incidents_year_before,
    (now.incidents - earlier.incidents) / nullif(earlier.incidents, 0) AS change_rate
FROM counts AS now
LEFT JOIN counts AS earlier
    ON earlier.primary_crime_type = now.primary_crime_type
    AND earlier.month_start = now.month_start - INTERVAL 1 YEAR
