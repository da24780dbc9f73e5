-- Each administrative location with its hash key and how many share that key.
SELECT *, count(*) OVER (PARTITION BY location_hash) AS tuples_sharing_hash
FROM (
    SELECT
        md5(array_to_string([
            ifnull(part, '_dbt_utils_surrogate_key_null_')
            FOR part IN [beat, district, ward::VARCHAR, community_area, location_description]
        ], '-')) AS location_hash,
        beat, district, ward, community_area, location_description,
        count(*) AS staged_rows
    FROM $stage_incidents
    GROUP BY ALL
)
