-- Rows and distinct complaints of each received month (NULL month is one group).
SELECT CASE WHEN CASE WHEN regexp_full_match(substr(date_received, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(date_received, 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL THEN substr(date_received, 1, 7) END AS received_month,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT complaint_id) AS BIGINT) AS n_ids
FROM complaint_records GROUP BY 1
