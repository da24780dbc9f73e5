-- The staged rows of the deliveries.
SELECT * EXCLUDE (loaded_at) FROM $staged_deliveries
