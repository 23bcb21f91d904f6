-- Queue entries of known routes as events: route path, enqueue time, lower-cased headers, body unchanged.
WITH entries AS (
    SELECT row_number() OVER () AS rid, q.*, w.path
    FROM queue_entries q
    JOIN webhook_routes w ON lower(regexp_replace(q.webhook_path, '/$', '')) = lower(w.path)
),
header_pairs AS (
    SELECT e.rid, lower(h.name) AS name, h.pos, json_extract_string(e.headers, '$."' || h.name || '"') AS value
    FROM entries e,
         (SELECT unnest(json_keys(e.headers)) AS name, generate_subscripts(json_keys(e.headers), 1) AS pos) h
),
header_last AS (
    SELECT rid, name, arg_max(value, pos) AS value FROM header_pairs GROUP BY 1, 2
),
header_maps AS (
    SELECT rid, map(list(name ORDER BY name), list(value ORDER BY name)) AS headers FROM header_last GROUP BY 1
)
SELECT e.entry_id, e.event_id, e.path,
       make_timestamp(CAST(CAST(e.queued_at_ns AS HUGEINT) // 1000 AS BIGINT)) AS queued_at,
       coalesce(h.headers, MAP {}::MAP(VARCHAR, VARCHAR)) AS headers,
       e.payload AS body
FROM entries e
LEFT JOIN header_maps h ON h.rid = e.rid
