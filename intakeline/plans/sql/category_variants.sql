-- Category spellings equal after folding case, white space (no-break space included) and curly apostrophes.
WITH p AS (
  SELECT 'product' AS column_name, product AS value FROM complaint_records WHERE product IS NOT NULL
  UNION ALL
  SELECT 'company' AS column_name, company AS value FROM complaint_records WHERE company IS NOT NULL
  UNION ALL
  SELECT 'state' AS column_name, state AS value FROM complaint_records WHERE state IS NOT NULL
  UNION ALL
  SELECT 'company_response' AS column_name, company_response AS value FROM complaint_records WHERE company_response IS NOT NULL
  UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, consumer_consent_provided AS value FROM complaint_records WHERE consumer_consent_provided IS NOT NULL
  UNION ALL
  SELECT 'submitted_via' AS column_name, submitted_via AS value FROM complaint_records WHERE submitted_via IS NOT NULL
  UNION ALL
  SELECT 'timely' AS column_name, timely AS value FROM complaint_records WHERE timely IS NOT NULL
  UNION ALL
  SELECT 'consumer_disputed' AS column_name, consumer_disputed AS value FROM complaint_records WHERE consumer_disputed IS NOT NULL
), c AS (
  SELECT column_name, value, count(*) AS n_rows,
         lower(translate(trim(regexp_replace(value, '[\s\x{00A0}]+', ' ', 'g')), '‘’', '''''')) AS normalised_value
  FROM p GROUP BY column_name, value
), g AS (
  SELECT column_name, normalised_value, count(*) AS n_variants FROM c GROUP BY ALL HAVING count(*) >= 2
)
SELECT column_name, normalised_value, value, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_variants AS BIGINT) AS n_variants
FROM c JOIN g USING (column_name, normalised_value)
