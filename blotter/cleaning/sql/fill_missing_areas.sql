-- The rows that lack a ward or community area, filled from their block.
WITH
    staged AS (FROM $stage_incidents),
    wards AS (
        SELECT DISTINCT ON (block_address) block_address, ward AS usual_ward
        FROM staged WHERE ward IS NOT NULL
        GROUP BY block_address, ward ORDER BY count(*) DESC, ward
    ),
    areas AS (
        SELECT DISTINCT ON (block_address) block_address, community_area AS usual_area
        FROM staged WHERE community_area IS NOT NULL
        GROUP BY block_address, community_area ORDER BY count(*) DESC, community_area
    )
SELECT
    crime_id,
    block_address,
    ifnull(staged.ward, usual_ward) AS ward,
    ifnull(staged.community_area, usual_area) AS community_area,
    staged.ward IS NULL AND usual_ward IS NOT NULL AS ward_filled,
    staged.community_area IS NULL AND usual_area IS NOT NULL AS area_filled
FROM staged LEFT JOIN wards USING (block_address) LEFT JOIN areas USING (block_address)
WHERE staged.ward IS NULL OR staged.community_area IS NULL
