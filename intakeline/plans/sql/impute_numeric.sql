-- diff_in_days with NULLs filled by the mean over training rows.
WITH d AS (SELECT *, CAST(epoch_us(CASE WHEN regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_sent_to_company, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END) - epoch_us(CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_received, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END) AS DOUBLE) / 86400000000.0 AS diff_in_days FROM complaint_records),
m AS (SELECT avg(diff_in_days) AS mean FROM d WHERE consumer_disputed IN ('Yes', 'No') AND substr(md5('42:' || complaint_id), 1, 8) >= '33333333')
SELECT complaint_id, source_file, loaded_at, diff_in_days, coalesce(diff_in_days, (SELECT mean FROM m)) AS im_diff_in_days FROM d
