-- Days between a store's first and last run covered by no run or by several runs.
WITH l AS (
  SELECT data_file_path, run_id, CASE WHEN regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(from_date, '%Y-%m-%d') AS DATE) END AS f, CASE WHEN regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(to_date, '%Y-%m-%d') AS DATE) END AS t FROM load_ledger
), u AS (
  SELECT * FROM l WHERE f IS NOT NULL AND t IS NOT NULL AND f < t
), span AS (
  SELECT data_file_path, min(f) AS lo, max(t) AS hi FROM u GROUP BY data_file_path
), days AS (
  SELECT data_file_path, CAST(unnest(generate_series(lo, hi - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM span
), n AS (
  SELECT d.data_file_path, d.day, count(DISTINCT u.run_id) AS n_runs
  FROM days d LEFT JOIN u ON u.data_file_path = d.data_file_path AND d.day >= u.f AND d.day < u.t
  GROUP BY d.data_file_path, d.day
)
SELECT data_file_path, day, CASE WHEN n_runs = 0 THEN 'gap' ELSE 'overlap' END AS kind, CAST(n_runs AS BIGINT) AS n_runs
FROM n WHERE n_runs <> 1
