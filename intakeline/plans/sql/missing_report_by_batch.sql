-- Missing report of the record columns per landing batch (source_file).
WITH m AS (
  SELECT * FROM complaint_records
), c AS (
  SELECT source_file AS source_file, 'complaint_id' AS column_name, count(*) AS total_row, count(*) - count(complaint_id) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'date_received' AS column_name, count(*) AS total_row, count(*) - count(date_received) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'date_sent_to_company' AS column_name, count(*) AS total_row, count(*) - count(date_sent_to_company) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'product' AS column_name, count(*) AS total_row, count(*) - count(product) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'sub_product' AS column_name, count(*) AS total_row, count(*) - count(sub_product) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'issue' AS column_name, count(*) AS total_row, count(*) - count(issue) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'sub_issue' AS column_name, count(*) AS total_row, count(*) - count(sub_issue) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'company' AS column_name, count(*) AS total_row, count(*) - count(company) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'state' AS column_name, count(*) AS total_row, count(*) - count(state) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'zip_code' AS column_name, count(*) AS total_row, count(*) - count(zip_code) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'tags' AS column_name, count(*) AS total_row, count(*) - count(tags) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'company_response' AS column_name, count(*) AS total_row, count(*) - count(company_response) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'company_public_response' AS column_name, count(*) AS total_row, count(*) - count(company_public_response) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'consumer_consent_provided' AS column_name, count(*) AS total_row, count(*) - count(consumer_consent_provided) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'submitted_via' AS column_name, count(*) AS total_row, count(*) - count(submitted_via) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'timely' AS column_name, count(*) AS total_row, count(*) - count(timely) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'consumer_disputed' AS column_name, count(*) AS total_row, count(*) - count(consumer_disputed) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'complaint_what_happened' AS column_name, count(*) AS total_row, count(*) - count(complaint_what_happened) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT source_file AS source_file, 'has_narrative' AS column_name, count(*) AS total_row, count(*) - count(has_narrative) AS missing_row FROM m GROUP BY 1
)
SELECT source_file, column_name, CAST(total_row AS BIGINT) AS total_row, CAST(missing_row AS BIGINT) AS missing_row,
       CAST(CASE WHEN total_row > 0 THEN missing_row * 100.0 / total_row END AS DOUBLE) AS missing_percentage
FROM c
