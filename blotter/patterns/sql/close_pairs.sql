-- Every ordered pair of events of one type within 500 feet and 14 days.
WITH events AS (
    SELECT
        *,
        (x_coordinate::DECIMAL(38, 9) * 1000000000)::HUGEINT AS x,
        (y_coordinate::DECIMAL(38, 9) * 1000000000)::HUGEINT AS y
    FROM $located_events
)
SELECT
    one.node,
    other.node AS neighbor,
    one.incident_date - other.incident_date AS days,
    (one.x - other.x) * (one.x - other.x) + (one.y - other.y) * (one.y - other.y) AS square
FROM events AS one JOIN events AS other USING (primary_crime_type)
WHERE abs(days) <= 14 AND square <= 500000000000::HUGEINT * 500000000000
