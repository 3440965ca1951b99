-- Issue vocabulary of training rows with document frequency and idf = ln((N + 1) / (df + 1)).
WITH t AS (SELECT * FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No') AND substr(md5('42:' || complaint_id), 1, 8) >= '33333333'), tt AS (
  SELECT row_number() OVER () AS rid, list_filter(regexp_split_to_array(lower(coalesce(issue, '')), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS toks FROM t
), dfc AS (
  SELECT term, count(*) AS df FROM (SELECT DISTINCT rid, unnest(toks) AS term FROM tt) GROUP BY term
), idf AS (
  SELECT term, CAST(df AS BIGINT) AS df, ln((CAST((SELECT count(*) FROM t) AS DOUBLE) + 1) / (df + 1)) AS idf FROM dfc
)
SELECT term, df, idf FROM idf
