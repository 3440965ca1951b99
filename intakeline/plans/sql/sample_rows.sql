-- The keyed 10% sample: md5 of '42:' || complaint_id, first eight hex digits below '1999999a'.
SELECT * FROM complaint_records WHERE substr(md5('42:' || complaint_id), 1, 8) < '1999999a'
