-- The extract's current versions, with a null batch and load number, and all delivered rows.
FROM $current_versions UNION ALL BY NAME FROM $staged_deliveries
