-- The districts of the beats that have several.
SELECT
    beat, district,
    count(*) AS staged_rows,
    count(*) / sum(count(*)) OVER of_beat AS share,
    row_number() OVER (of_beat ORDER BY count(*) DESC, district) = 1 AS is_main
FROM $stage_incidents
WHERE beat IS NOT NULL AND district IS NOT NULL
GROUP BY beat, district
WINDOW of_beat AS (PARTITION BY beat)
QUALIFY count(*) OVER of_beat > 1
