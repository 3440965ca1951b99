-- Strict YYYY-MM-DD check and ordering status of every requested range.
WITH c AS (
  SELECT request_id, CASE WHEN regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(from_date, '%Y-%m-%d') AS DATE) END AS from_value, CASE WHEN regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(to_date, '%Y-%m-%d') AS DATE) END AS to_value FROM date_ranges
), k AS (
  SELECT *, CASE WHEN from_value IS NULL OR to_value IS NULL THEN 'invalid'
                 WHEN from_value > to_value THEN 'reversed'
                 WHEN from_value = to_value THEN 'empty' ELSE 'ok' END AS status,
         CASE WHEN to_value - from_value > 365 THEN 'year' WHEN to_value - from_value > 30 THEN 'month'
              WHEN to_value - from_value > 7 THEN 'week' ELSE 'whole' END AS size
  FROM c
)
SELECT request_id, from_value IS NOT NULL AS from_ok, to_value IS NOT NULL AS to_ok, from_value, to_value, status FROM k
