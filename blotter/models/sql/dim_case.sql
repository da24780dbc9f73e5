-- Each distinct state of a case.
SELECT DISTINCT
    md5(crime_id::VARCHAR) AS case_key,
    crime_id,
    case_number,
    was_arrest_made,
    is_domestic_violence,
    CASE
        WHEN is_domestic_violence AND was_arrest_made THEN 'Domestic with Arrest'
        WHEN NOT is_domestic_violence AND was_arrest_made THEN 'Non-Domestic with Arrest'
        WHEN is_domestic_violence AND NOT was_arrest_made THEN 'Domestic without Arrest'
        WHEN NOT is_domestic_violence AND NOT was_arrest_made THEN 'Non-Domestic without Arrest'
        ELSE 'Unknown'
    END AS case_classification,
    data_quality_flag,
    data_quality_flag = 'VALID' AS is_high_quality
FROM $stage_incidents
