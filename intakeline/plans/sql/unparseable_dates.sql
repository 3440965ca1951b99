-- Stored rows whose received or sent date is present but not an ISO timestamp.
SELECT DISTINCT complaint_id, source_file, loaded_at, date_received, date_sent_to_company,
       CASE WHEN (date_received IS NOT NULL AND NOT (regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_received, '%Y-%m-%d')) IS NOT NULL)) AND (date_sent_to_company IS NOT NULL AND NOT (regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_sent_to_company, '%Y-%m-%d')) IS NOT NULL)) THEN 'both'
            WHEN (date_received IS NOT NULL AND NOT (regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_received, '%Y-%m-%d')) IS NOT NULL)) THEN 'date_received'
            ELSE 'date_sent_to_company' END AS bad_field
FROM complaint_records
WHERE (date_received IS NOT NULL AND NOT (regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_received, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_received, '%Y-%m-%d')) IS NOT NULL)) OR (date_sent_to_company IS NOT NULL AND NOT (regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') AND coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S'), try_strptime(date_sent_to_company, '%Y-%m-%d')) IS NOT NULL))
