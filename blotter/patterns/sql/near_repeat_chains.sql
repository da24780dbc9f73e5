-- Each event with the chain of close events that it belongs to.
WITH nodes AS MATERIALIZED (FROM $located_events), links AS MATERIALIZED (FROM $close_pairs)
SELECT
    * EXCLUDE (node, component),
    min(crime_id) OVER series AS chain_first_id,
    count(*) OVER series AS chain_events,
    min(incident_date) OVER series AS chain_start,
    max(incident_date) OVER series AS chain_end
FROM nodes JOIN $components USING (node)
WINDOW series AS (PARTITION BY component)
