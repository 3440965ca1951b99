-- Labelled store rows with 'No' as 0.0 and 'Yes' as 1.0.
SELECT complaint_id, source_file, loaded_at, consumer_disputed,
       CASE consumer_disputed WHEN 'Yes' THEN 1.0 ELSE 0.0 END AS indexed_consumer_disputed
FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No')
