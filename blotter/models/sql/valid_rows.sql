-- The staged rows that have a date, a crime type and a kind of place.
FROM $stage_incidents WHERE data_quality_flag = 'VALID'
