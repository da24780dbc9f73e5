-- The quality of the deliveries per day of loading.
SELECT
    delivered.loaded_at::DATE AS load_date,
    count(*) AS delivered_rows,
    count(*) - count(crime_id) AS rejected_rows,
    count(*) FILTER (data_quality_flag = 'MISSING_DATE') AS missing_date,
    count(*) FILTER (data_quality_flag = 'MISSING_CRIME_TYPE') AS missing_crime_type,
    count(*) FILTER (data_quality_flag = 'MISSING_LOCATION') AS missing_location,
    count(*) FILTER (data_quality_flag = 'VALID') AS valid_rows,
    count(*) FILTER (delivered.loaded_at::DATE - incident_date > 30) AS late_rows,
    valid_rows / delivered_rows AS valid_share
FROM incident_updates AS delivered LEFT JOIN $staged_deliveries USING (load_seq)
GROUP BY 1
