-- Distinct values per column, NULL counted as one value, with the missing percentage.
WITH c AS (
  SELECT 'complaint_id' AS column_name, count(DISTINCT complaint_id) + max(CASE WHEN complaint_id IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(complaint_id) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'date_received' AS column_name, count(DISTINCT date_received) + max(CASE WHEN date_received IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(date_received) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'date_sent_to_company' AS column_name, count(DISTINCT date_sent_to_company) + max(CASE WHEN date_sent_to_company IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(date_sent_to_company) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'product' AS column_name, count(DISTINCT product) + max(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(product) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'sub_product' AS column_name, count(DISTINCT sub_product) + max(CASE WHEN sub_product IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(sub_product) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'issue' AS column_name, count(DISTINCT issue) + max(CASE WHEN issue IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(issue) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'sub_issue' AS column_name, count(DISTINCT sub_issue) + max(CASE WHEN sub_issue IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(sub_issue) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'company' AS column_name, count(DISTINCT company) + max(CASE WHEN company IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(company) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'state' AS column_name, count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(state) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'zip_code' AS column_name, count(DISTINCT zip_code) + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(zip_code) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'tags' AS column_name, count(DISTINCT tags) + max(CASE WHEN tags IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(tags) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'company_response' AS column_name, count(DISTINCT company_response) + max(CASE WHEN company_response IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(company_response) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'company_public_response' AS column_name, count(DISTINCT company_public_response) + max(CASE WHEN company_public_response IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(company_public_response) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, count(DISTINCT consumer_consent_provided) + max(CASE WHEN consumer_consent_provided IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(consumer_consent_provided) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'submitted_via' AS column_name, count(DISTINCT submitted_via) + max(CASE WHEN submitted_via IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(submitted_via) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'timely' AS column_name, count(DISTINCT timely) + max(CASE WHEN timely IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(timely) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'consumer_disputed' AS column_name, count(DISTINCT consumer_disputed) + max(CASE WHEN consumer_disputed IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(consumer_disputed) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'complaint_what_happened' AS column_name, count(DISTINCT complaint_what_happened) + max(CASE WHEN complaint_what_happened IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(complaint_what_happened) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'has_narrative' AS column_name, count(DISTINCT has_narrative) + max(CASE WHEN has_narrative IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(has_narrative) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'source_file' AS column_name, count(DISTINCT source_file) + max(CASE WHEN source_file IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(source_file) AS missing_row FROM complaint_records
UNION ALL
  SELECT 'loaded_at' AS column_name, count(DISTINCT loaded_at) + max(CASE WHEN loaded_at IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS total_row, count(*) - count(loaded_at) AS missing_row FROM complaint_records
)
SELECT column_name, CAST(coalesce(n_distinct, 0) AS BIGINT) AS n_distinct,
       CAST(CASE WHEN total_row > 0 THEN missing_row * 100.0 / total_row END AS DOUBLE) AS missing_percentage
FROM c
