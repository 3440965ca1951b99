-- Windows of a run with no good answer after at least six attempts.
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
SELECT run_id, batch_name, min(window_start) AS window_start, min(window_end) AS window_end,
       CAST(count(*) AS BIGINT) AS attempts,
       arg_max_null(status, row(attempt, response_id)) AS last_status, arg_max_null(body, row(attempt, response_id)) AS last_body,
       arg_max_null(fetched_at, row(attempt, response_id)) AS last_fetched_at
FROM g GROUP BY run_id, batch_name
HAVING NOT bool_or(good) AND count(*) >= 6
