-- Model-ready rows: split, imputed days, category indexes, issue terms in the vocabulary, encoded label.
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
  SELECT row_number() OVER () AS rid, * FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No')
), terms AS (
  SELECT rid, count(*) AS n FROM (SELECT rid, unnest(list_filter(regexp_split_to_array(lower(coalesce(issue, '')), '[ \t\n\r\f\v]+'), lambda x: x <> '')) AS term FROM base) JOIN idf USING (term) GROUP BY rid
)
SELECT complaint_id, source_file, loaded_at,
       CASE WHEN substr(md5('42:' || complaint_id), 1, 8) < '33333333' THEN 'test' ELSE 'train' END AS split,
       coalesce(CAST(epoch_us(CASE WHEN regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_sent_to_company, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END) - epoch_us(CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_received, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END) AS DOUBLE) / 86400000000.0, (SELECT mean FROM m)) AS im_diff_in_days,
       CAST(coalesce((SELECT category_index FROM idx WHERE idx.column_name = 'company_response' AND idx.value = coalesce(company_response, (SELECT mode FROM modes WHERE column_name = 'company_response'))), (SELECT vector_size FROM sizes WHERE sizes.column_name = 'company_response')) AS INTEGER) AS si_company_response, CAST(coalesce((SELECT category_index FROM idx WHERE idx.column_name = 'consumer_consent_provided' AND idx.value = coalesce(consumer_consent_provided, (SELECT mode FROM modes WHERE column_name = 'consumer_consent_provided'))), (SELECT vector_size FROM sizes WHERE sizes.column_name = 'consumer_consent_provided')) AS INTEGER) AS si_consumer_consent_provided, CAST(coalesce((SELECT category_index FROM idx WHERE idx.column_name = 'submitted_via' AND idx.value = coalesce(submitted_via, (SELECT mode FROM modes WHERE column_name = 'submitted_via'))), (SELECT vector_size FROM sizes WHERE sizes.column_name = 'submitted_via')) AS INTEGER) AS si_submitted_via,
       CAST(coalesce(terms.n, 0) AS INTEGER) AS n_issue_terms,
       CASE consumer_disputed WHEN 'Yes' THEN 1.0 ELSE 0.0 END AS indexed_consumer_disputed
FROM base LEFT JOIN terms USING (rid)
