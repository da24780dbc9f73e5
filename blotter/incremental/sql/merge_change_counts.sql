-- What each batch did to the table of current versions.
WITH
    states AS (FROM $table_around_batches),
    staged AS (FROM $staged_deliveries),
    batches AS (
        SELECT
            batch_no,
            count(*) AS delivered_rows,
            (SELECT count(*) FROM staged WHERE batch_no = one.batch_no) AS staged_rows,
            (SELECT count(DISTINCT crime_id) FROM staged WHERE batch_no = one.batch_no) AS ids,
            (SELECT count(*) FROM states WHERE batch = one.batch_no AND NOT is_after) AS held,
            (SELECT count(*) FROM states WHERE batch = one.batch_no AND is_after) AS table_rows,
            (SELECT count(*) FROM states WHERE batch = one.batch_no AND batch_no = batch) AS won
        FROM incident_updates AS one
        GROUP BY batch_no
    )
SELECT
    batch_no, delivered_rows, staged_rows,
    table_rows - held AS inserted,
    won - inserted AS updated,
    ids - won AS ignored,
    table_rows
FROM batches
