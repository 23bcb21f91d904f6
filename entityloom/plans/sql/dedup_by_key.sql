-- One row per entity key of the shipped mappings: the greatest (resource_index, record_seq, item_pos) wins.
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
labelled AS (
    SELECT r.record_seq, m.kind, m.resource_index, r.obj,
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
),
passing AS (
    SELECT * FROM labelled WHERE obj IS NOT NULL AND sel
),
ids AS (
    SELECT record_seq, resource_index, 0 AS item_pos, kind AS blueprint,
           json_extract(obj, CASE kind WHEN 'issue' THEN '$.key' WHEN 'cloud_resource' THEN '$.Identifier'
                                       WHEN 'user' THEN '$.login' ELSE '$.id' END) AS v
    FROM passing
    WHERE NOT (kind = 'pull_request' AND resource_index = 1)
    UNION ALL
    SELECT p.record_seq, p.resource_index, n.pos - 1 AS item_pos, 'user' AS blueprint, json_extract(n.item, '$.login') AS v
    FROM passing p,
         (SELECT unnest(CASE WHEN json_type(p.obj, '$.reviewRequests.nodes') = 'ARRAY'
                             THEN json_extract(p.obj, '$.reviewRequests.nodes[*]') END) AS item,
                 generate_subscripts(CASE WHEN json_type(p.obj, '$.reviewRequests.nodes') = 'ARRAY'
                             THEN json_extract(p.obj, '$.reviewRequests.nodes[*]') END, 1) AS pos) n
    WHERE p.kind = 'pull_request' AND p.resource_index = 1
),
judged AS (
    SELECT *,
           v IS NOT NULL AND json_type(v) <> 'NULL' AND CAST(v AS VARCHAR) NOT IN ('""', 'false', '[]', '{}')
           AND NOT coalesce(json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(v AS DOUBLE) = 0, false)
               AS valid,
           CASE WHEN json_type(v) = 'VARCHAR' THEN v->>'$' ELSE CAST(v AS VARCHAR) END AS id_text
    FROM ids
)
SELECT blueprint, id_text AS identifier,
       CAST(arg_max(resource_index, (resource_index, record_seq, item_pos)) AS INTEGER) AS resource_index,
       arg_max(record_seq, (resource_index, record_seq, item_pos)) AS record_seq,
       CAST(arg_max(item_pos, (resource_index, record_seq, item_pos)) AS INTEGER) AS item_pos
FROM judged
WHERE valid
GROUP BY 1, 2
