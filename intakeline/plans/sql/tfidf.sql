-- Tf-idf of each row's issue terms that are in the training vocabulary.
WITH t AS (SELECT * FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No') AND substr(md5('42:' || complaint_id), 1, 8) >= '33333333'), tt AS (
  SELECT row_number() OVER () AS rid, list_filter(regexp_split_to_array(lower(coalesce(issue, '')), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS toks FROM t
), dfc AS (
  SELECT term, count(*) AS df FROM (SELECT DISTINCT rid, unnest(toks) AS term FROM tt) GROUP BY term
), idf AS (
  SELECT term, CAST(df AS BIGINT) AS df, ln((CAST((SELECT count(*) FROM t) AS DOUBLE) + 1) / (df + 1)) AS idf FROM dfc
), r AS (
  SELECT row_number() OVER () AS rid, complaint_id, source_file, loaded_at, list_filter(regexp_split_to_array(lower(coalesce(issue, '')), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS toks FROM complaint_records
), rt AS (
  SELECT rid, complaint_id, source_file, loaded_at, unnest(toks) AS term FROM r
), tf AS (
  SELECT rid, complaint_id, source_file, loaded_at, term, CAST(count(*) AS DOUBLE) AS tf FROM rt GROUP BY ALL
)
SELECT tf.complaint_id, tf.source_file, tf.loaded_at, tf.term, tf.tf, tf.tf * idf.idf AS tfidf
FROM tf JOIN idf USING (term)
