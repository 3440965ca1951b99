-- Windows with no good answer in any run.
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
SELECT window_start, window_end, min(batch_name) AS batch_name,
       CAST(count(DISTINCT run_id) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS attempts,
       max(fetched_at) AS last_fetched_at
FROM g GROUP BY window_start, window_end
HAVING NOT bool_or(good)
