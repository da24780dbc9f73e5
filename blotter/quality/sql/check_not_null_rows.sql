-- The rows that fail a not-null test.
SELECT model_name, column_name, crime_id, case_number FROM $tested_cells WHERE text IS NULL
