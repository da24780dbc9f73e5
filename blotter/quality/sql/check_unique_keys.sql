-- The key values that occur more than once in their model.
SELECT model_name, column_name, text AS key_value, count(*) AS occurrences
FROM $tested_cells
WHERE is_key AND text IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
