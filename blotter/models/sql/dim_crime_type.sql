-- Each offense with its key, labels and commonest national code.
SELECT DISTINCT ON (iucr_code, primary_crime_type, crime_description)
    md5(concat_ws('-', iucr_code, primary_crime_type, crime_description)) AS crime_type_key,
    iucr_code,
    fbi_code,
    primary_crime_type,
    crime_description,
    coalesce(any_value(crime_category), 'Other') AS crime_category,
    coalesce(any_value(severity_level), 'Low Severity') AS severity_level
FROM $stage_incidents LEFT JOIN $named_crime_types USING (primary_crime_type)
WHERE (iucr_code || primary_crime_type || crime_description) IS NOT NULL
GROUP BY iucr_code, fbi_code, primary_crime_type, crime_description
ORDER BY count(*) DESC, fbi_code NULLS LAST
