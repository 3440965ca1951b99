-- Rows per value of each categorical feature (NULL is a value) and its share.
WITH p AS (
  SELECT 'company_response' AS column_name, company_response AS value FROM complaint_records
UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, consumer_consent_provided AS value FROM complaint_records
UNION ALL
  SELECT 'submitted_via' AS column_name, submitted_via AS value FROM complaint_records
), n AS (
  SELECT column_name, value, count(*) AS n_rows FROM p GROUP BY column_name, value
)
SELECT column_name, value, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_rows AS DOUBLE) / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM n
