-- Landing records to append: one per complaint id not yet stored, earliest file version first.
WITH p AS (
  SELECT *,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY'
              THEN coalesce(list_bool_and(list_transform(json_extract(content, '$[*]'), lambda e: json_type(e) = 'OBJECT')), TRUE)
              ELSE FALSE END AS readable
  FROM landing_files
), e AS (
  SELECT file_id, file_name, written_at, unnest(json_extract(content, '$[*]')) AS e,
         generate_subscripts(json_extract(content, '$[*]'), 1) - 1 AS position
  FROM p WHERE readable
), rec AS (
  SELECT file_id, file_name, written_at, position,
         json_extract_string(e, '$.complaint_id') AS complaint_id,
       json_extract_string(e, '$.date_received') AS date_received,
       json_extract_string(e, '$.date_sent_to_company') AS date_sent_to_company,
       json_extract_string(e, '$.product') AS product,
       json_extract_string(e, '$.sub_product') AS sub_product,
       json_extract_string(e, '$.issue') AS issue,
       json_extract_string(e, '$.sub_issue') AS sub_issue,
       json_extract_string(e, '$.company') AS company,
       json_extract_string(e, '$.state') AS state,
       json_extract_string(e, '$.zip_code') AS zip_code,
       json_extract_string(e, '$.tags') AS tags,
       json_extract_string(e, '$.company_response') AS company_response,
       json_extract_string(e, '$.company_public_response') AS company_public_response,
       json_extract_string(e, '$.consumer_consent_provided') AS consumer_consent_provided,
       json_extract_string(e, '$.submitted_via') AS submitted_via,
       json_extract_string(e, '$.timely') AS timely,
       json_extract_string(e, '$.consumer_disputed') AS consumer_disputed,
       json_extract_string(e, '$.complaint_what_happened') AS complaint_what_happened,
       json_extract_string(e, '$.has_narrative') AS has_narrative
  FROM e
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY written_at, file_id, position) AS rn
  FROM rec WHERE complaint_id IS NOT NULL
)
SELECT complaint_id, date_received, date_sent_to_company, product, sub_product, issue, sub_issue, company, state, zip_code, tags, company_response, company_public_response, consumer_consent_provided, submitted_via, timely, consumer_disputed, complaint_what_happened, has_narrative, file_name AS source_file
FROM ranked
WHERE rn = 1 AND complaint_id NOT IN (SELECT complaint_id FROM complaint_records)
