-- New complaints of an ingestion run over the answers' whole span [least window_start, greatest window_end).
WITH span AS (
  SELECT min(window_start) AS lo, max(window_end) AS hi FROM api_responses
), r AS (
  SELECT *,
         CASE WHEN coalesce(json_valid(body), FALSE) AND json_type(body) = 'ARRAY'
              THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), TRUE)
              ELSE FALSE END AS array_of_objects
  FROM api_responses
), g AS (
  SELECT * FROM r WHERE coalesce(status BETWEEN 200 AND 299, FALSE) AND array_of_objects
), e AS (
  SELECT response_id, fetched_at, batch_name, unnest(json_extract(body, '$[*]')) AS e,
         generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS position
  FROM g, span WHERE window_start >= lo AND window_end <= hi
), rec AS (
  SELECT response_id, fetched_at, batch_name, position,
         json_extract_string(e, '$._source.complaint_id') AS complaint_id,
       json_extract_string(e, '$._source.date_received') AS date_received,
       json_extract_string(e, '$._source.date_sent_to_company') AS date_sent_to_company,
       json_extract_string(e, '$._source.product') AS product,
       json_extract_string(e, '$._source.sub_product') AS sub_product,
       json_extract_string(e, '$._source.issue') AS issue,
       json_extract_string(e, '$._source.sub_issue') AS sub_issue,
       json_extract_string(e, '$._source.company') AS company,
       json_extract_string(e, '$._source.state') AS state,
       json_extract_string(e, '$._source.zip_code') AS zip_code,
       json_extract_string(e, '$._source.tags') AS tags,
       json_extract_string(e, '$._source.company_response') AS company_response,
       json_extract_string(e, '$._source.company_public_response') AS company_public_response,
       json_extract_string(e, '$._source.consumer_consent_provided') AS consumer_consent_provided,
       json_extract_string(e, '$._source.submitted_via') AS submitted_via,
       json_extract_string(e, '$._source.timely') AS timely,
       json_extract_string(e, '$._source.consumer_disputed') AS consumer_disputed,
       json_extract_string(e, '$._source.complaint_what_happened') AS complaint_what_happened,
       json_extract_string(e, '$._source.has_narrative') AS has_narrative
  FROM e WHERE json_type(e, '$._source') = 'OBJECT'
), dated AS (
  SELECT rec.* FROM rec, span
  WHERE CASE WHEN regexp_full_match(substr(date_received, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(date_received, 1, 10), '%Y-%m-%d') AS DATE) END >= lo AND CASE WHEN regexp_full_match(substr(date_received, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(date_received, 1, 10), '%Y-%m-%d') AS DATE) END < hi
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY fetched_at, response_id, position) AS rn
  FROM dated WHERE complaint_id IS NOT NULL
)
SELECT complaint_id, date_received, date_sent_to_company, product, sub_product, issue, sub_issue, company, state, zip_code, tags, company_response, company_public_response, consumer_consent_provided, submitted_via, timely, consumer_disputed, complaint_what_happened, has_narrative, batch_name
FROM ranked
WHERE rn = 1 AND complaint_id NOT IN (SELECT complaint_id FROM complaint_records)
