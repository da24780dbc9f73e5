-- The weeks in which a district lies far above the eight weeks before.
WITH weeks AS (
    SELECT district, date_trunc('week', incident_date)::DATE AS week_start, count(*) AS incidents
    FROM $valid_rows
    WHERE district IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, ifnull(sum(earlier.incidents), 0) / 8 AS expected, now.incidents - expected AS excess
FROM weeks AS now
LEFT JOIN weeks AS earlier
    ON earlier.district = now.district AND now.week_start - earlier.week_start BETWEEN 7 AND 56
WHERE now.week_start BETWEEN DATE '2015-03-02' AND DATE '2030-12-30' AND now.incidents >= 5
GROUP BY 1, 2, 3
HAVING excess > 3 * sqrt(expected)
