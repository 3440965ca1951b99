-- Fetch task per window: URL with the window dates and the batch name.
WITH c AS (
  SELECT request_id, CASE WHEN regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(from_date, '%Y-%m-%d') AS DATE) END AS from_value, CASE WHEN regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(to_date, '%Y-%m-%d') AS DATE) END AS to_value FROM date_ranges
), k AS (
  SELECT *, CASE WHEN from_value IS NULL OR to_value IS NULL THEN 'invalid'
                 WHEN from_value > to_value THEN 'reversed'
                 WHEN from_value = to_value THEN 'empty' ELSE 'ok' END AS status,
         CASE WHEN to_value - from_value > 365 THEN 'year' WHEN to_value - from_value > 30 THEN 'month'
              WHEN to_value - from_value > 7 THEN 'week' ELSE 'whole' END AS size
  FROM c
), s AS (
  SELECT request_id, from_value, to_value, size, CAST(unnest(generate_series(from_value, to_value, INTERVAL 1 DAY)) AS DATE) AS d
  FROM k WHERE status = 'ok'
), b AS (
  SELECT request_id, size, d FROM s
  WHERE d = from_value OR d = to_value OR (CASE size WHEN 'week' THEN dayofweek(d) = 0
                      WHEN 'month' THEN d = last_day(d)
                      WHEN 'year' THEN month(d) = 12 AND day(d) = 31
                      ELSE FALSE END)
), w AS (
  SELECT request_id, d AS window_start, lead(d) OVER (PARTITION BY request_id ORDER BY d) AS window_end,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY d) - 1 AS INTEGER) AS window_index, size
  FROM b
)
SELECT request_id, window_start, window_end,
       'https://complaints.example.org/api/v1/?date_received_max=' || strftime(window_end, '%Y-%m-%d')
         || '&date_received_min=' || strftime(window_start, '%Y-%m-%d') || '&field=all&format=json' AS url,
       'complaints_' || strftime(window_start, '%Y-%m-%d') || '_' || strftime(window_end, '%Y-%m-%d') AS batch_name
FROM w WHERE window_end IS NOT NULL
