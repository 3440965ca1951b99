-- Complaints stored in two adjacent batches sharing the record's date as boundary.
WITH w AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_extract(source_file, '^[A-Za-z0-9]+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_extract(source_file, '^[A-Za-z0-9]+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1), '%Y-%m-%d') AS DATE) END AS ws,
         CASE WHEN regexp_full_match(regexp_extract(source_file, '^[A-Za-z0-9]+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_extract(source_file, '^[A-Za-z0-9]+_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '%Y-%m-%d') AS DATE) END AS we,
         CASE WHEN regexp_full_match(substr(date_received, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(date_received, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM complaint_records
), e AS (
  SELECT *, row_number() OVER (PARTITION BY complaint_id, d, source_file ORDER BY loaded_at) AS rn FROM w WHERE d = we
), s AS (
  SELECT *, row_number() OVER (PARTITION BY complaint_id, d, source_file ORDER BY loaded_at) AS rn FROM w WHERE d = ws
), p AS (
  SELECT a.complaint_id, a.d AS boundary_date, a.source_file AS earlier_file, b.source_file AS later_file,
         (a.complaint_id IS NOT DISTINCT FROM b.complaint_id AND a.date_received IS NOT DISTINCT FROM b.date_received AND a.date_sent_to_company IS NOT DISTINCT FROM b.date_sent_to_company AND a.product IS NOT DISTINCT FROM b.product AND a.sub_product IS NOT DISTINCT FROM b.sub_product AND a.issue IS NOT DISTINCT FROM b.issue AND a.sub_issue IS NOT DISTINCT FROM b.sub_issue AND a.company IS NOT DISTINCT FROM b.company AND a.state IS NOT DISTINCT FROM b.state AND a.zip_code IS NOT DISTINCT FROM b.zip_code AND a.tags IS NOT DISTINCT FROM b.tags AND a.company_response IS NOT DISTINCT FROM b.company_response AND a.company_public_response IS NOT DISTINCT FROM b.company_public_response AND a.consumer_consent_provided IS NOT DISTINCT FROM b.consumer_consent_provided AND a.submitted_via IS NOT DISTINCT FROM b.submitted_via AND a.timely IS NOT DISTINCT FROM b.timely AND a.consumer_disputed IS NOT DISTINCT FROM b.consumer_disputed AND a.complaint_what_happened IS NOT DISTINCT FROM b.complaint_what_happened AND a.has_narrative IS NOT DISTINCT FROM b.has_narrative) AS identical
  FROM e a JOIN s b ON a.complaint_id = b.complaint_id AND a.d = b.d
  WHERE a.rn = 1 AND b.rn = 1
)
SELECT complaint_id, boundary_date, earlier_file, later_file, identical FROM p
