-- Rows per dispute label value, whether it can train, and its share.
WITH n AS (SELECT consumer_disputed AS value, count(*) AS n_rows FROM complaint_records GROUP BY 1)
SELECT value, CAST(n_rows AS BIGINT) AS n_rows, coalesce(value IN ('Yes', 'No'), FALSE) AS usable,
       CAST(n_rows AS DOUBLE) / sum(n_rows) OVER () AS share
FROM n
