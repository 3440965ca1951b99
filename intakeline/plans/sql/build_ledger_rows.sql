-- Ledger row of each run; the checkpoint stops at the first failed window.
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
), w AS (
  SELECT run_id, window_start, window_end, bool_or(good) AS ok,
         coalesce(arg_min(n_records, row(attempt, response_id)) FILTER (WHERE good), 0) AS n_records
  FROM g GROUP BY run_id, window_start, window_end
)
SELECT run_id, min(window_start) AS from_date,
       coalesce(min(window_start) FILTER (WHERE NOT ok), max(window_end)) AS to_date,
       CAST(count(*) AS BIGINT) AS n_windows,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_failed_windows,
       CAST(coalesce(sum(n_records) FILTER (WHERE ok), 0) AS BIGINT) AS n_rows
FROM w GROUP BY run_id
