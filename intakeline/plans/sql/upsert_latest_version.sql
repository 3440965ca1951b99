-- Latest loaded row of each complaint and its number of distinct record versions.
WITH v AS (
  SELECT complaint_id, count(*) AS n_versions FROM (SELECT DISTINCT complaint_id, date_received, date_sent_to_company, product, sub_product, issue, sub_issue, company, state, zip_code, tags, company_response, company_public_response, consumer_consent_provided, submitted_via, timely, consumer_disputed, complaint_what_happened, has_narrative FROM complaint_records) GROUP BY complaint_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY loaded_at DESC, source_file DESC) AS rn FROM complaint_records
)
SELECT r.complaint_id, r.date_received, r.date_sent_to_company, r.product, r.sub_product, r.issue, r.sub_issue, r.company, r.state, r.zip_code, r.tags, r.company_response, r.company_public_response, r.consumer_consent_provided, r.submitted_via, r.timely, r.consumer_disputed, r.complaint_what_happened, r.has_narrative, r.source_file, r.loaded_at, CAST(v.n_versions AS BIGINT) AS n_versions
FROM r JOIN v USING (complaint_id) WHERE rn = 1
