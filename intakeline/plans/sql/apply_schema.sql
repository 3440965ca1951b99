-- The store with the declared columns first and both dates read as UTC instants.
SELECT company_response, consumer_consent_provided, submitted_via, timely, CASE WHEN regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_sent_to_company, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_sent_to_company || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_sent_to_company, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END AS date_sent_to_company, CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN coalesce(try_strptime(date_received, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(date_received || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(replace(date_received, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END AS date_received, company, issue, product, state, zip_code, consumer_disputed, complaint_id, sub_product, sub_issue, tags, company_public_response, complaint_what_happened, has_narrative, source_file, loaded_at FROM complaint_records
