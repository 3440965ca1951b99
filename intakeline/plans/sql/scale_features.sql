-- Non-zero named features of every row, scaled by their sample deviation over training rows.
WITH t AS (SELECT * FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No') AND substr(md5('42:' || complaint_id), 1, 8) >= '33333333'), modes AS (
  SELECT 'company_response' AS column_name, (SELECT company_response FROM (SELECT company_response, count(*) AS n FROM t WHERE company_response IS NOT NULL GROUP BY company_response) ORDER BY n DESC, company_response LIMIT 1) AS mode
  UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, (SELECT consumer_consent_provided FROM (SELECT consumer_consent_provided, count(*) AS n FROM t WHERE consumer_consent_provided IS NOT NULL GROUP BY consumer_consent_provided) ORDER BY n DESC, consumer_consent_provided LIMIT 1) AS mode
  UNION ALL
  SELECT 'submitted_via' AS column_name, (SELECT submitted_via FROM (SELECT submitted_via, count(*) AS n FROM t WHERE submitted_via IS NOT NULL GROUP BY submitted_via) ORDER BY n DESC, submitted_via LIMIT 1) AS mode
), pairs AS (
  SELECT 'company_response' AS column_name, coalesce(company_response, (SELECT mode FROM modes WHERE column_name = 'company_response')) AS value FROM t
  UNION ALL
  SELECT 'consumer_consent_provided' AS column_name, coalesce(consumer_consent_provided, (SELECT mode FROM modes WHERE column_name = 'consumer_consent_provided')) AS value FROM t
  UNION ALL
  SELECT 'submitted_via' AS column_name, coalesce(submitted_via, (SELECT mode FROM modes WHERE column_name = 'submitted_via')) AS value FROM t
), counts AS (
  SELECT column_name, value, count(*) AS n_rows FROM pairs WHERE value IS NOT NULL GROUP BY column_name, value
), idx AS (
  SELECT column_name, value, n_rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS category_index
  FROM counts
), sizes AS (
  SELECT column_name, CAST(count(*) AS INTEGER) AS vector_size FROM idx GROUP BY column_name
), tt AS (
  SELECT row_number() OVER () AS rid, list_filter(regexp_split_to_array(lower(coalesce(issue, '')), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS toks FROM t
), dfc AS (
  SELECT term, count(*) AS df FROM (SELECT DISTINCT rid, unnest(toks) AS term FROM tt) GROUP BY term
), idf AS (
  SELECT term, CAST(df AS BIGINT) AS df, ln((CAST((SELECT count(*) FROM t) AS DOUBLE) + 1) / (df + 1)) AS idf FROM dfc
),
m AS (SELECT avg(CAST(epoch_us(CASE WHEN regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_sent_to_company, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END) - epoch_us(CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_received, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END) AS DOUBLE) / 86400000000.0) AS mean FROM t),
base AS (
  SELECT row_number() OVER () AS rid, *, consumer_disputed IN ('Yes', 'No') AND substr(md5('42:' || complaint_id), 1, 8) >= '33333333' AS is_train, list_filter(regexp_split_to_array(lower(coalesce(issue, '')), '[ \t\n\r\f\v]+'), lambda x: x <> '') AS toks FROM complaint_records
), l AS (
  SELECT rid, 'company_response' AS column_name, coalesce(company_response, (SELECT mode FROM modes WHERE column_name = 'company_response')) AS value FROM base
  UNION ALL
  SELECT rid, 'consumer_consent_provided' AS column_name, coalesce(consumer_consent_provided, (SELECT mode FROM modes WHERE column_name = 'consumer_consent_provided')) AS value FROM base
  UNION ALL
  SELECT rid, 'submitted_via' AS column_name, coalesce(submitted_via, (SELECT mode FROM modes WHERE column_name = 'submitted_via')) AS value FROM base
), oh AS (
  SELECT l.rid, l.column_name || '=' || l.value AS feature, 1.0 AS value
  FROM l JOIN idx ON idx.column_name = l.column_name AND idx.value = l.value
), days AS (
  SELECT rid, 'im_diff_in_days' AS feature, coalesce(CAST(epoch_us(CASE WHEN regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_sent_to_company, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END) - epoch_us(CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_received, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END) AS DOUBLE) / 86400000000.0, (SELECT mean FROM m)) AS value FROM base
), rt AS (
  SELECT rid, unnest(toks) AS term FROM base
), tf AS (
  SELECT rid, term, CAST(count(*) AS DOUBLE) AS tf FROM rt GROUP BY rid, term
), txt AS (
  SELECT rid, 'issue:' || term AS feature, tf * idf AS value FROM tf JOIN idf USING (term)
), fv AS (
  SELECT * FROM (SELECT * FROM oh UNION ALL SELECT * FROM days UNION ALL SELECT * FROM txt)
  WHERE value IS NOT NULL AND value <> 0
), n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM t),
dev AS (
  SELECT feature, sqrt((var_pop(value) * count(*) + avg(value) * avg(value) * count(*) * ((SELECT n FROM n) - count(*)) / (SELECT n FROM n)) / ((SELECT n FROM n) - 1)) AS std
  FROM fv JOIN base USING (rid) WHERE base.is_train GROUP BY feature
)
SELECT base.complaint_id, base.source_file, base.loaded_at, fv.feature, fv.value,
       CASE WHEN dev.std > 0 THEN fv.value / dev.std ELSE 0.0 END AS scaled
FROM fv JOIN base USING (rid) LEFT JOIN dev USING (feature)
