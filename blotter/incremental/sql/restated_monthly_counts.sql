-- The monthly counts that each batch changes.
SELECT
    batch AS batch_no,
    date_trunc('month', incident_date)::DATE AS month_start,
    count(*) FILTER (NOT is_after) AS count_before,
    count(*) FILTER (is_after) AS count_after
FROM $table_around_batches
WHERE data_quality_flag = 'VALID'
GROUP BY 1, 2
HAVING count_before != count_after
