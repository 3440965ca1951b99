-- Missing report of the record columns per received month (NULL month is one group).
WITH m AS (
  SELECT *, CASE WHEN regexp_full_match(substr(date_received, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(date_received, 1, 10), '%Y-%m-%d') IS NOT NULL THEN substr(date_received, 1, 7) END AS received_month FROM complaint_records
), c AS (
  SELECT received_month AS received_month, 'complaint_id' AS column_name, count(*) AS total_row, count(*) - count(complaint_id) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'date_received' AS column_name, count(*) AS total_row, count(*) - count(date_received) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'date_sent_to_company' AS column_name, count(*) AS total_row, count(*) - count(date_sent_to_company) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'product' AS column_name, count(*) AS total_row, count(*) - count(product) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'sub_product' AS column_name, count(*) AS total_row, count(*) - count(sub_product) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'issue' AS column_name, count(*) AS total_row, count(*) - count(issue) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'sub_issue' AS column_name, count(*) AS total_row, count(*) - count(sub_issue) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'company' AS column_name, count(*) AS total_row, count(*) - count(company) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'state' AS column_name, count(*) AS total_row, count(*) - count(state) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'zip_code' AS column_name, count(*) AS total_row, count(*) - count(zip_code) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'tags' AS column_name, count(*) AS total_row, count(*) - count(tags) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'company_response' AS column_name, count(*) AS total_row, count(*) - count(company_response) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'company_public_response' AS column_name, count(*) AS total_row, count(*) - count(company_public_response) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'consumer_consent_provided' AS column_name, count(*) AS total_row, count(*) - count(consumer_consent_provided) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'submitted_via' AS column_name, count(*) AS total_row, count(*) - count(submitted_via) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'timely' AS column_name, count(*) AS total_row, count(*) - count(timely) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'consumer_disputed' AS column_name, count(*) AS total_row, count(*) - count(consumer_disputed) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'complaint_what_happened' AS column_name, count(*) AS total_row, count(*) - count(complaint_what_happened) AS missing_row FROM m GROUP BY 1
UNION ALL
  SELECT received_month AS received_month, 'has_narrative' AS column_name, count(*) AS total_row, count(*) - count(has_narrative) AS missing_row FROM m GROUP BY 1
)
SELECT received_month, column_name, CAST(total_row AS BIGINT) AS total_row, CAST(missing_row AS BIGINT) AS missing_row,
       CAST(CASE WHEN total_row > 0 THEN missing_row * 100.0 / total_row END AS DOUBLE) AS missing_percentage
FROM c
