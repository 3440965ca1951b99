-- Rejected columns of every store row, with the reason message.
SELECT complaint_id, sub_product, sub_issue, tags, company_public_response, complaint_what_happened,
       'Contains many missing values' AS error_msg
FROM complaint_records
