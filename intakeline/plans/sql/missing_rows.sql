-- Store rows whose state is NULL.
SELECT * FROM complaint_records WHERE state IS NULL
