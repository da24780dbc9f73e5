-- The five commonest crime types of each district.
SELECT
    district_name,
    (row_number() OVER (in_district ORDER BY count(*) DESC, primary_crime_type))::INTEGER AS type_rank,
    primary_crime_type,
    count(*) AS incidents,
    sum(arrest_count)::BIGINT AS arrests,
    count(*) / sum(count(*)) OVER in_district AS share_of_district
FROM $labelled_facts
WHERE crime_type_key IS NOT NULL AND location_key IS NOT NULL
GROUP BY district_name, primary_crime_type
WINDOW in_district AS (PARTITION BY district_name)
QUALIFY type_rank <= 5
