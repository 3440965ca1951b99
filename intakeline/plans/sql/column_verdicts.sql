-- Verdict of each record column: unwanted, too sparse (strictly above 30% NULL) or keep.
WITH c AS (
  SELECT 'complaint_id' AS column_name, count(*) AS total_row, count(*) - count(complaint_id) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'date_received' AS column_name, count(*) AS total_row, count(*) - count(date_received) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'date_sent_to_company' AS column_name, count(*) AS total_row, count(*) - count(date_sent_to_company) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'product' AS column_name, count(*) AS total_row, count(*) - count(product) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'sub_product' AS column_name, count(*) AS total_row, count(*) - count(sub_product) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'issue' AS column_name, count(*) AS total_row, count(*) - count(issue) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'sub_issue' AS column_name, count(*) AS total_row, count(*) - count(sub_issue) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'company' AS column_name, count(*) AS total_row, count(*) - count(company) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'state' AS column_name, count(*) AS total_row, count(*) - count(state) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'zip_code' AS column_name, count(*) AS total_row, count(*) - count(zip_code) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'tags' AS column_name, count(*) AS total_row, count(*) - count(tags) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'company_response' AS column_name, count(*) AS total_row, count(*) - count(company_response) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'company_public_response' AS column_name, count(*) AS total_row, count(*) - count(company_public_response) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, count(*) AS total_row, count(*) - count(consumer_consent_provided) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'submitted_via' AS column_name, count(*) AS total_row, count(*) - count(submitted_via) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'timely' AS column_name, count(*) AS total_row, count(*) - count(timely) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'consumer_disputed' AS column_name, count(*) AS total_row, count(*) - count(consumer_disputed) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'complaint_what_happened' AS column_name, count(*) AS total_row, count(*) - count(complaint_what_happened) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'has_narrative' AS column_name, count(*) AS total_row, count(*) - count(has_narrative) AS missing_row FROM complaint_records
)
SELECT column_name, CAST(total_row AS BIGINT) AS total_row, CAST(missing_row AS BIGINT) AS missing_row,
       CAST(CASE WHEN total_row > 0 THEN missing_row * 100.0 / total_row END AS DOUBLE) AS missing_percentage,
       CASE WHEN column_name IN (SELECT column_name FROM column_roles WHERE role = 'unwanted') THEN 'unwanted'
       WHEN total_row > 0 AND missing_row * 100 > 30 * total_row THEN 'too_sparse'
       ELSE 'keep' END AS verdict
FROM c
