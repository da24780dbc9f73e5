-- The staged rows of the earlier extract.
WITH raw_incidents AS (FROM prior_incidents) FROM $stage_incidents
