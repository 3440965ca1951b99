-- Stored rows received before the start of their batch's window.
WITH w AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_extract(source_file, '^[A-Za-z0-9]+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_extract(source_file, '^[A-Za-z0-9]+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1), '%Y-%m-%d') AS DATE) END AS ws,
         CASE WHEN regexp_full_match(regexp_extract(source_file, '^[A-Za-z0-9]+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_extract(source_file, '^[A-Za-z0-9]+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '%Y-%m-%d') AS DATE) END AS we,
         CASE WHEN regexp_full_match(substr(date_received, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(date_received, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM complaint_records
)
SELECT DISTINCT complaint_id, d AS received_date, source_file, ws AS window_start,
       CAST(ws - d AS INTEGER) AS days_late, loaded_at
FROM w WHERE d < ws
