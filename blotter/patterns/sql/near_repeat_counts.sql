-- Each event with its close forerunners.
SELECT
    event.* EXCLUDE (node),
    count(neighbor) AS precursors,
    count(*) FILTER (square = 0) AS same_spot_precursors,
    min(days)::INTEGER AS days_since_precursor
FROM $located_events AS event LEFT JOIN (FROM $close_pairs WHERE days > 0) USING (node)
GROUP BY ALL
