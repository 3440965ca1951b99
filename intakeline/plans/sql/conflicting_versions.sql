-- Fields that differ between each complaint's first and last loaded rows.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY loaded_at, source_file) AS a,
            row_number() OVER (PARTITION BY complaint_id ORDER BY loaded_at DESC, source_file DESC) AS z
  FROM complaint_records
), f AS (SELECT * FROM o WHERE a = 1), l AS (SELECT * FROM o WHERE z = 1)
  SELECT complaint_id, 'date_received' AS field, f.date_received AS first_value, l.date_received AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.date_received IS DISTINCT FROM l.date_received
  UNION ALL
  SELECT complaint_id, 'date_sent_to_company' AS field, f.date_sent_to_company AS first_value, l.date_sent_to_company AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.date_sent_to_company IS DISTINCT FROM l.date_sent_to_company
  UNION ALL
  SELECT complaint_id, 'product' AS field, f.product AS first_value, l.product AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.product IS DISTINCT FROM l.product
  UNION ALL
  SELECT complaint_id, 'sub_product' AS field, f.sub_product AS first_value, l.sub_product AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.sub_product IS DISTINCT FROM l.sub_product
  UNION ALL
  SELECT complaint_id, 'issue' AS field, f.issue AS first_value, l.issue AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.issue IS DISTINCT FROM l.issue
  UNION ALL
  SELECT complaint_id, 'sub_issue' AS field, f.sub_issue AS first_value, l.sub_issue AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.sub_issue IS DISTINCT FROM l.sub_issue
  UNION ALL
  SELECT complaint_id, 'company' AS field, f.company AS first_value, l.company AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.company IS DISTINCT FROM l.company
  UNION ALL
  SELECT complaint_id, 'state' AS field, f.state AS first_value, l.state AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.state IS DISTINCT FROM l.state
  UNION ALL
  SELECT complaint_id, 'zip_code' AS field, f.zip_code AS first_value, l.zip_code AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.zip_code IS DISTINCT FROM l.zip_code
  UNION ALL
  SELECT complaint_id, 'tags' AS field, f.tags AS first_value, l.tags AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.tags IS DISTINCT FROM l.tags
  UNION ALL
  SELECT complaint_id, 'company_response' AS field, f.company_response AS first_value, l.company_response AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.company_response IS DISTINCT FROM l.company_response
  UNION ALL
  SELECT complaint_id, 'company_public_response' AS field, f.company_public_response AS first_value, l.company_public_response AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.company_public_response IS DISTINCT FROM l.company_public_response
  UNION ALL
  SELECT complaint_id, 'consumer_consent_provided' AS field, f.consumer_consent_provided AS first_value, l.consumer_consent_provided AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.consumer_consent_provided IS DISTINCT FROM l.consumer_consent_provided
  UNION ALL
  SELECT complaint_id, 'submitted_via' AS field, f.submitted_via AS first_value, l.submitted_via AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.submitted_via IS DISTINCT FROM l.submitted_via
  UNION ALL
  SELECT complaint_id, 'timely' AS field, f.timely AS first_value, l.timely AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.timely IS DISTINCT FROM l.timely
  UNION ALL
  SELECT complaint_id, 'consumer_disputed' AS field, f.consumer_disputed AS first_value, l.consumer_disputed AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.consumer_disputed IS DISTINCT FROM l.consumer_disputed
  UNION ALL
  SELECT complaint_id, 'complaint_what_happened' AS field, f.complaint_what_happened AS first_value, l.complaint_what_happened AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.complaint_what_happened IS DISTINCT FROM l.complaint_what_happened
  UNION ALL
  SELECT complaint_id, 'has_narrative' AS field, f.has_narrative AS first_value, l.has_narrative AS last_value, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at FROM f JOIN l USING (complaint_id) WHERE f.has_narrative IS DISTINCT FROM l.has_narrative
