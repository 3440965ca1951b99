-- Labelled store rows split by key: first eight md5 hex digits of '42:' || id below '33333333' are held out.
SELECT complaint_id, source_file, loaded_at,
       CASE WHEN substr(md5('42:' || complaint_id), 1, 8) < '33333333' THEN 'test' ELSE 'train' END AS split
FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No')
