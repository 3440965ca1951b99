-- Accepted columns of every store row, in input order.
SELECT date_received, date_sent_to_company, product, issue, company, state, zip_code, company_response,
       consumer_consent_provided, submitted_via, timely, consumer_disputed, has_narrative
FROM complaint_records
