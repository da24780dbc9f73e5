-- The tests of one model and the tests of one type.
WITH results AS (FROM $run_data_tests)
SELECT 'model:dim_crime_type' AS selector, *
FROM results
WHERE model_name = 'dim_crime_type' OR (test_type = 'relationships' AND column_name = 'crime_type_key')
UNION ALL
SELECT 'test_type:unique', * FROM results WHERE test_type = 'unique'
