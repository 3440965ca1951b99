-- Days of valid requested ranges that no good fetch answer covers.
WITH c AS (
  SELECT request_id, CASE WHEN regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(from_date, '%Y-%m-%d') AS DATE) END AS from_value, CASE WHEN regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(to_date, '%Y-%m-%d') AS DATE) END AS to_value FROM date_ranges
), k AS (
  SELECT *, CASE WHEN from_value IS NULL OR to_value IS NULL THEN 'invalid'
                 WHEN from_value > to_value THEN 'reversed'
                 WHEN from_value = to_value THEN 'empty' ELSE 'ok' END AS status,
         CASE WHEN to_value - from_value > 365 THEN 'year' WHEN to_value - from_value > 30 THEN 'month'
              WHEN to_value - from_value > 7 THEN 'week' ELSE 'whole' END AS size
  FROM c
), r AS (
  SELECT *,
         CASE WHEN coalesce(json_valid(body), FALSE) AND json_type(body) = 'ARRAY'
              THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), TRUE)
              ELSE FALSE END AS array_of_objects
  FROM api_responses
), g AS (
  SELECT window_start, window_end FROM r WHERE coalesce(status BETWEEN 200 AND 299, FALSE) AND array_of_objects
), days AS (
  SELECT request_id, CAST(unnest(generate_series(from_value, to_value - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM k WHERE status = 'ok'
)
SELECT request_id, day FROM days
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.window_start <= days.day AND days.day < g.window_end)
