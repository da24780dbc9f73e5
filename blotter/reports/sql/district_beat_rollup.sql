-- Totals for the city, its districts and their beats.
WITH areas AS (
    SELECT
        area.*,
        count(*) AS incidents,
        sum(arrest_count)::BIGINT AS arrests,
        sum(domestic_violence_count)::BIGINT AS domestic_incidents
    FROM $labelled_facts AS fact, LATERAL (
        VALUES
            ('beat', ifnull(fact.district_name, 'Unknown District'), ifnull(fact.beat_name, 'Unknown Beat')),
            ('district', ifnull(fact.district_name, 'Unknown District'), NULL),
            ('city', NULL, NULL)
    ) AS area (area_level, district_name, beat_name)
    GROUP BY ALL
)
SELECT area.*, area.incidents / parent.incidents AS share_of_parent
FROM areas AS area
LEFT JOIN areas AS parent
    ON (area.area_level = 'district' AND parent.area_level = 'city')
    OR (area.area_level = 'beat' AND parent.area_level = 'district'
        AND area.district_name = parent.district_name)
