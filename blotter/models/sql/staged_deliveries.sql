-- The staged rows of the deliveries.
WITH raw_incidents AS (FROM incident_updates) FROM $stage_incidents
