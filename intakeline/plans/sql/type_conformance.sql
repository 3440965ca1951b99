-- Present values failing each contract-typed column's declared type.
WITH c AS (
  SELECT 'company_response' AS column_name, 'string' AS declared_type, count(company_response) AS n_present, count(CASE WHEN company_response IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN company_response IS NOT NULL AND FALSE THEN company_response END) AS example FROM complaint_records
UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, 'string' AS declared_type, count(consumer_consent_provided) AS n_present, count(CASE WHEN consumer_consent_provided IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN consumer_consent_provided IS NOT NULL AND FALSE THEN consumer_consent_provided END) AS example FROM complaint_records
UNION ALL
  SELECT 'submitted_via' AS column_name, 'string' AS declared_type, count(submitted_via) AS n_present, count(CASE WHEN submitted_via IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN submitted_via IS NOT NULL AND FALSE THEN submitted_via END) AS example FROM complaint_records
UNION ALL
  SELECT 'timely' AS column_name, 'string' AS declared_type, count(timely) AS n_present, count(CASE WHEN timely IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN timely IS NOT NULL AND FALSE THEN timely END) AS example FROM complaint_records
UNION ALL
  SELECT 'date_sent_to_company' AS column_name, 'timestamp' AS declared_type, count(date_sent_to_company) AS n_present, count(CASE WHEN date_sent_to_company IS NOT NULL AND NOT (regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_sent_to_company, '%Y-%m-%d')) IS NOT NULL) THEN 1 END) AS n_failing, min(CASE WHEN date_sent_to_company IS NOT NULL AND NOT (regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_sent_to_company, '%Y-%m-%d')) IS NOT NULL) THEN date_sent_to_company END) AS example FROM complaint_records
UNION ALL
  SELECT 'date_received' AS column_name, 'timestamp' AS declared_type, count(date_received) AS n_present, count(CASE WHEN date_received IS NOT NULL AND NOT (regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_received, '%Y-%m-%d')) IS NOT NULL) THEN 1 END) AS n_failing, min(CASE WHEN date_received IS NOT NULL AND NOT (regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_received, '%Y-%m-%d')) IS NOT NULL) THEN date_received END) AS example FROM complaint_records
UNION ALL
  SELECT 'company' AS column_name, 'string' AS declared_type, count(company) AS n_present, count(CASE WHEN company IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN company IS NOT NULL AND FALSE THEN company END) AS example FROM complaint_records
UNION ALL
  SELECT 'issue' AS column_name, 'string' AS declared_type, count(issue) AS n_present, count(CASE WHEN issue IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN issue IS NOT NULL AND FALSE THEN issue END) AS example FROM complaint_records
UNION ALL
  SELECT 'product' AS column_name, 'string' AS declared_type, count(product) AS n_present, count(CASE WHEN product IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN product IS NOT NULL AND FALSE THEN product END) AS example FROM complaint_records
UNION ALL
  SELECT 'state' AS column_name, 'string' AS declared_type, count(state) AS n_present, count(CASE WHEN state IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN state IS NOT NULL AND FALSE THEN state END) AS example FROM complaint_records
UNION ALL
  SELECT 'zip_code' AS column_name, 'string' AS declared_type, count(zip_code) AS n_present, count(CASE WHEN zip_code IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN zip_code IS NOT NULL AND FALSE THEN zip_code END) AS example FROM complaint_records
UNION ALL
  SELECT 'consumer_disputed' AS column_name, 'string' AS declared_type, count(consumer_disputed) AS n_present, count(CASE WHEN consumer_disputed IS NOT NULL AND FALSE THEN 1 END) AS n_failing, min(CASE WHEN consumer_disputed IS NOT NULL AND FALSE THEN consumer_disputed END) AS example FROM complaint_records
)
SELECT column_name, declared_type, CAST(n_present AS BIGINT) AS n_present, CAST(n_failing AS BIGINT) AS n_failing,
       CAST(CASE WHEN n_present > 0 THEN n_failing / n_present END AS DOUBLE) AS failing_share, example
FROM c
WHERE column_name IN (SELECT column_name FROM column_roles WHERE declared_type IS NOT NULL)
