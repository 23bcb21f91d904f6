-- Each cloud resource's tag list as a map; a repeated key keeps the value of its last element.
WITH res AS (
    SELECT record_seq, payload->>'$.Identifier' AS identifier, payload
    FROM raw_records
    WHERE kind = 'cloud_resource' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
),
tags AS (
    SELECT r.record_seq, t.pos, t.tag->>'$.Key' AS k, t.tag->>'$.Value' AS v
    FROM res r,
         (SELECT unnest(json_extract(r.payload, '$.Properties.Tags[*]')) AS tag,
                 generate_subscripts(json_extract(r.payload, '$.Properties.Tags[*]'), 1) AS pos) t
),
last AS (
    SELECT record_seq, k, arg_max(v, pos) AS v
    FROM tags
    WHERE k IS NOT NULL
    GROUP BY record_seq, k
),
maps AS (
    SELECT record_seq, map(list(k ORDER BY k), list(v ORDER BY k)) AS tags
    FROM last
    GROUP BY record_seq
)
SELECT r.record_seq, r.identifier, coalesce(m.tags, MAP {}::MAP(VARCHAR, VARCHAR)) AS tags
FROM res r
LEFT JOIN maps m ON m.record_seq = r.record_seq
