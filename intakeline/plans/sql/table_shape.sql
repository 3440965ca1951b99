-- Rows and columns of the store.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(21 AS INTEGER) AS n_columns, count(*) = 0 AS is_empty
FROM complaint_records
