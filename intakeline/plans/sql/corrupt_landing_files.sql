-- Landing files that are not a JSON array of objects, with the reason.
WITH p AS (
  SELECT *,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY'
              THEN coalesce(list_bool_and(list_transform(json_extract(content, '$[*]'), lambda e: json_type(e) = 'OBJECT')), TRUE)
              ELSE FALSE END AS readable
  FROM landing_files
)
SELECT file_id, file_name, written_at,
       CASE WHEN NOT coalesce(json_valid(content), FALSE) THEN 'unparseable'
            WHEN json_type(content) <> 'ARRAY' THEN 'not_array'
            ELSE 'bad_element' END AS reason,
       CAST(length(content) AS BIGINT) AS n_chars
FROM p WHERE NOT readable
