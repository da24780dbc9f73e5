-- The national codes of the offenses that have several.
SELECT
    iucr_code, primary_crime_type, crime_description, fbi_code,
    count(*) AS staged_rows,
    count(*) / sum(count(*)) OVER offense AS share,
    (row_number() OVER (offense ORDER BY count(*) DESC, fbi_code NULLS LAST))::INTEGER AS code_rank
FROM $stage_incidents
WHERE (iucr_code || primary_crime_type || crime_description) IS NOT NULL
GROUP BY 1, 2, 3, 4
WINDOW offense AS (PARTITION BY iucr_code, primary_crime_type, crime_description)
QUALIFY count(*) OVER offense > 1
