-- Bad fetch answers with a reason and the wait hint (first run of digits plus two seconds).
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
SELECT response_id, run_id, batch_name, attempt, status, body,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
            ELSE 'bad_body' END AS reason,
       try_cast(nullif(regexp_extract(body, '([0-9]+)', 1), '') AS BIGINT) + 2 AS wait_hint_s
FROM g WHERE NOT good
