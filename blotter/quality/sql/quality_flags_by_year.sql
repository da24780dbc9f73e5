-- Each flag's count and share per year.
SELECT
    incident_year,
    flag AS data_quality_flag,
    count(*) FILTER (staged.data_quality_flag = flag) AS row_count,
    row_count / count(*) AS share_of_year
FROM $stage_incidents AS staged,
    unnest(['VALID', 'MISSING_DATE', 'MISSING_CRIME_TYPE', 'MISSING_LOCATION']) AS flags (flag)
GROUP BY incident_year, flag
