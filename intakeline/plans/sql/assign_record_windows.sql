-- Owning half-open window of each dated record over the store's whole date span.
WITH r AS (
  SELECT DISTINCT complaint_id, source_file, loaded_at, CASE WHEN regexp_full_match(substr(date_received, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(date_received, 1, 10), '%Y-%m-%d') AS DATE) END AS record_date FROM complaint_records
), bounds AS (
  SELECT min(record_date) AS from_value, max(record_date) + 1 AS to_value FROM r
), k AS (
  SELECT 0 AS request_id, from_value, to_value,
         CASE WHEN to_value - from_value > 365 THEN 'year' WHEN to_value - from_value > 30 THEN 'month'
              WHEN to_value - from_value > 7 THEN 'week' ELSE 'whole' END AS size, 'ok' AS status
  FROM bounds
), s AS (
  SELECT request_id, from_value, to_value, size, CAST(unnest(generate_series(from_value, to_value, INTERVAL 1 DAY)) AS DATE) AS d
  FROM k WHERE status = 'ok'
), b AS (
  SELECT request_id, size, d FROM s WHERE d = from_value OR d = to_value OR (CASE size WHEN 'week' THEN dayofweek(d) = 0
                      WHEN 'month' THEN d = last_day(d)
                      WHEN 'year' THEN month(d) = 12 AND day(d) = 31
                      ELSE FALSE END)
), w AS (
  SELECT d AS window_start, lead(d) OVER (ORDER BY d) AS window_end FROM b
)
SELECT r.complaint_id, r.source_file, r.loaded_at, r.record_date, w.window_start, w.window_end,
       r.source_file = 'complaints_' || strftime(w.window_start, '%Y-%m-%d') || '_' || strftime(w.window_end, '%Y-%m-%d') || '.json' AS in_own_batch
FROM r JOIN w ON r.record_date >= w.window_start AND r.record_date < w.window_end
