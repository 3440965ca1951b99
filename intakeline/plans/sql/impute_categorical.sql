-- Categorical features with NULLs filled by the training mode (ties to the least value).
WITH t AS (SELECT * FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No') AND substr(md5('42:' || complaint_id), 1, 8) >= '33333333'), modes AS (
  SELECT 'company_response' AS column_name, (SELECT company_response FROM (SELECT company_response, count(*) AS n FROM t WHERE company_response IS NOT NULL GROUP BY company_response) ORDER BY n DESC, company_response LIMIT 1) AS mode
  UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, (SELECT consumer_consent_provided FROM (SELECT consumer_consent_provided, count(*) AS n FROM t WHERE consumer_consent_provided IS NOT NULL GROUP BY consumer_consent_provided) ORDER BY n DESC, consumer_consent_provided LIMIT 1) AS mode
  UNION ALL
  SELECT 'submitted_via' AS column_name, (SELECT submitted_via FROM (SELECT submitted_via, count(*) AS n FROM t WHERE submitted_via IS NOT NULL GROUP BY submitted_via) ORDER BY n DESC, submitted_via LIMIT 1) AS mode
)
SELECT complaint_id, source_file, loaded_at, coalesce(company_response, (SELECT mode FROM modes WHERE column_name = 'company_response')) AS im_company_response, coalesce(consumer_consent_provided, (SELECT mode FROM modes WHERE column_name = 'consumer_consent_provided')) AS im_consumer_consent_provided, coalesce(submitted_via, (SELECT mode FROM modes WHERE column_name = 'submitted_via')) AS im_submitted_via FROM complaint_records
