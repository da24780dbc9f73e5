-- One row per natural key of each dimension, with the member's rows as sorted text.
SELECT table_name, natural_key, list(content ORDER BY content) AS content
FROM (
    SELECT 'dim_date', calendar_date::VARCHAR, to_json(member)::VARCHAR FROM $dim_date AS member
    UNION ALL
    SELECT 'dim_crime_type', to_json([iucr_code, primary_crime_type, crime_description])::VARCHAR,
           to_json(member)::VARCHAR
    FROM $dim_crime_type AS member
    UNION ALL
    SELECT 'dim_location', to_json(member)::VARCHAR, '' FROM $defaulted_locations AS member
    UNION ALL
    SELECT 'dim_case', crime_id::VARCHAR, to_json(member)::VARCHAR FROM $dim_case AS member
) AS members (table_name, natural_key, content)
GROUP BY ALL
