-- Cloud resources without an excluded tag (env=test, app=legacy); unknown tags stay.
WITH res AS (
  SELECT record_seq, json_extract_string(payload, '$.Identifier') AS identifier,
         CAST(json_extract(payload, '$.Properties.Tags') AS JSON[]) AS tags
  FROM raw_records
  WHERE kind = 'cloud_resource' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
)
SELECT record_seq, identifier FROM res
WHERE NOT coalesce(list_bool_or(list_transform(tags, lambda t:
  (json_extract_string(t, '$.Key') = 'env' AND json_extract_string(t, '$.Value') = 'test')
  OR (json_extract_string(t, '$.Key') = 'app' AND json_extract_string(t, '$.Value') = 'legacy'))), false)
