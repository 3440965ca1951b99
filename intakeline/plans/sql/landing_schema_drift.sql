-- Fields outside the record schema, or holding non-string JSON, per readable landing file.
WITH p AS (
  SELECT *,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY'
              THEN coalesce(list_bool_and(list_transform(json_extract(content, '$[*]'), lambda e: json_type(e) = 'OBJECT')), TRUE)
              ELSE FALSE END AS readable
  FROM landing_files
), e AS (
  SELECT file_id, file_name, unnest(json_extract(content, '$[*]')) AS e
  FROM p WHERE readable
), k AS (
  SELECT file_id, file_name, e, unnest(json_keys(e)) AS field FROM e
), t AS (
  SELECT file_id, file_name, field,
         CASE json_type(json_extract(e, '$."' || field || '"'))
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
              WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN NULL ELSE 'number' END AS json_type
  FROM k
)
SELECT file_id, file_name, field, json_type, CAST(count(*) AS BIGINT) AS n_elements
FROM t
WHERE json_type IS NOT NULL
  AND (field NOT IN ('complaint_id', 'date_received', 'date_sent_to_company', 'product', 'sub_product', 'issue', 'sub_issue', 'company', 'state', 'zip_code', 'tags', 'company_response', 'company_public_response', 'consumer_consent_provided', 'submitted_via', 'timely', 'consumer_disputed', 'complaint_what_happened', 'has_narrative') OR json_type <> 'string')
GROUP BY file_id, file_name, field, json_type
