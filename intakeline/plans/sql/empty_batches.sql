-- Good answers and landing files without records.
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
)
SELECT 'response' AS source, response_id AS id, batch_name AS name FROM g WHERE good AND n_records = 0
UNION ALL
SELECT 'landing' AS source, file_id AS id, file_name AS name FROM landing_files
WHERE coalesce(json_valid(content), FALSE) AND json_type(content) = 'ARRAY' AND json_array_length(content) = 0
