-- Next load of each store path: checkpoint, start (floor 2023-01-01), end 2025-01-01, status.
WITH l AS (
  SELECT data_file_path, CASE WHEN regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(from_date, '%Y-%m-%d') AS DATE) END AS f, CASE WHEN regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(to_date, '%Y-%m-%d') AS DATE) END AS t FROM load_ledger
), u AS (
  SELECT *, coalesce(f IS NOT NULL AND t IS NOT NULL AND f <= t, FALSE) AS usable FROM l
), p AS (
  SELECT data_file_path, max(t) FILTER (WHERE usable) AS checkpoint,
         CAST(count(*) FILTER (WHERE NOT usable) AS BIGINT) AS ignored_rows
  FROM u GROUP BY data_file_path
)
SELECT data_file_path, checkpoint,
       greatest(coalesce(checkpoint, DATE '2023-01-01'), DATE '2023-01-01') AS start_date,
       DATE '2025-01-01' AS end_date,
       CASE WHEN greatest(coalesce(checkpoint, DATE '2023-01-01'), DATE '2023-01-01') >= DATE '2025-01-01'
            THEN 'nothing_to_do' ELSE 'load' END AS status,
       ignored_rows
FROM p
