-- Each record labelled by every mapping of its integration and kind, with the selectors of the shipped mappings
-- written out: error for a payload that is not an object without repeated keys or a selector that is not a
-- real boolean, passed when it is true, filtered when false.
WITH maps AS (
    SELECT DISTINCT integration, kind, resource_index FROM mappings
),
recs AS (
    SELECT record_seq, integration, kind,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                     AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
                THEN payload END AS obj
    FROM raw_records
),
verdicts AS (
    SELECT r.record_seq, m.resource_index, r.obj,
           CASE
               WHEN m.kind = 'repository' THEN NOT coalesce(CAST(json_extract(r.obj, '$.archived') AS BOOLEAN), false)
               WHEN m.kind = 'pull_request' AND m.resource_index = 0 THEN true
               WHEN m.kind = 'pull_request' AND m.resource_index = 1 THEN lower(r.obj->>'$.state') = 'open'
               WHEN m.kind = 'deployment' THEN r.obj->>'$.environment' IS NOT NULL
               WHEN m.kind = 'issue' THEN r.obj->>'$.fields.status.name' <> 'Won''t Do'
               WHEN m.kind IN ('service', 'incident', 'team') THEN true
               WHEN m.kind = 'cloud_resource' THEN r.obj->>'$.Type' LIKE 'Cloud::%'
               WHEN m.kind = 'user' THEN r.obj->>'$.status' <> 'DEPROVISIONED'
           END AS sel
    FROM recs r
    JOIN maps m ON m.integration = r.integration AND m.kind = r.kind
)
SELECT record_seq,
       CAST(resource_index AS INTEGER) AS resource_index,
       CASE WHEN obj IS NULL OR sel IS NULL THEN 'error' WHEN sel THEN 'passed' ELSE 'filtered' END AS status
FROM verdicts
