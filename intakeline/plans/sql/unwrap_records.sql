-- One row per element of a good answer whose _source is an object.
WITH r AS (
  SELECT *,
         CASE WHEN coalesce(json_valid(body), FALSE) AND json_type(body) = 'ARRAY'
              THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), TRUE)
              ELSE FALSE END AS array_of_objects
  FROM api_responses
), g AS (
  SELECT *, coalesce(status BETWEEN 200 AND 299, FALSE) AND array_of_objects AS good,
         CASE WHEN coalesce(status BETWEEN 200 AND 299, FALSE) AND array_of_objects
              THEN len(list_filter(json_extract(body, '$[*]'), lambda e: json_type(e, '$._source') = 'OBJECT')) END AS n_records
  FROM r
), e AS (
  SELECT response_id, batch_name, unnest(json_extract(body, '$[*]')) AS e,
         generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS position
  FROM g WHERE good
)
SELECT response_id, CAST(position AS INTEGER) AS position, batch_name,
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
