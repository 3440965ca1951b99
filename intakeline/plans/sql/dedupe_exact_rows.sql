-- Each set of identical store rows once, with the number of copies.
SELECT complaint_id, date_received, date_sent_to_company, product, sub_product, issue, sub_issue, company, state, zip_code, tags, company_response, company_public_response, consumer_consent_provided, submitted_via, timely, consumer_disputed, complaint_what_happened, has_narrative, source_file, loaded_at, CAST(count(*) AS BIGINT) AS n_copies FROM complaint_records GROUP BY ALL
