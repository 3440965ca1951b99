-- Category index fitted on training rows, most frequent first, plus the unseen bucket per column.
WITH t AS (SELECT * FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No') AND substr(md5('42:' || complaint_id), 1, 8) >= '33333333'), modes AS (
  SELECT 'company_response' AS column_name, (SELECT company_response FROM (SELECT company_response, count(*) AS n FROM t WHERE company_response IS NOT NULL GROUP BY company_response) ORDER BY n DESC, company_response LIMIT 1) AS mode
  UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, (SELECT consumer_consent_provided FROM (SELECT consumer_consent_provided, count(*) AS n FROM t WHERE consumer_consent_provided IS NOT NULL GROUP BY consumer_consent_provided) ORDER BY n DESC, consumer_consent_provided LIMIT 1) AS mode
  UNION ALL
  SELECT 'submitted_via' AS column_name, (SELECT submitted_via FROM (SELECT submitted_via, count(*) AS n FROM t WHERE submitted_via IS NOT NULL GROUP BY submitted_via) ORDER BY n DESC, submitted_via LIMIT 1) AS mode
), pairs AS (
  SELECT 'company_response' AS column_name, coalesce(company_response, (SELECT mode FROM modes WHERE column_name = 'company_response')) AS value FROM t
  UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, coalesce(consumer_consent_provided, (SELECT mode FROM modes WHERE column_name = 'consumer_consent_provided')) AS value FROM t
  UNION ALL
  SELECT 'submitted_via' AS column_name, coalesce(submitted_via, (SELECT mode FROM modes WHERE column_name = 'submitted_via')) AS value FROM t
), counts AS (
  SELECT column_name, value, count(*) AS n_rows FROM pairs WHERE value IS NOT NULL GROUP BY column_name, value
), idx AS (
  SELECT column_name, value, n_rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS category_index
  FROM counts
), sizes AS (
  SELECT column_name, CAST(count(*) AS INTEGER) AS vector_size FROM idx GROUP BY column_name
)
SELECT column_name, value, CAST(n_rows AS BIGINT) AS n_rows, category_index FROM idx
UNION ALL
SELECT column_name, NULL, CAST(0 AS BIGINT), vector_size FROM sizes
