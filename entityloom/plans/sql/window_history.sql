-- Incidents per service and 7-day window from 2026-01-01, the last window cut at 2026-06-30.
WITH recs AS (
  SELECT * FROM raw_records
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
),
services AS (
  SELECT DISTINCT json_extract_string(payload, '$.id') AS service_id FROM recs
  WHERE kind = 'service' AND json_extract_string(payload, '$.id') IS NOT NULL
),
inc AS (
  SELECT json_extract_string(payload, '$.id') AS id,
         arg_max(json_extract_string(payload, '$.service.id'), record_seq) AS service_id,
         arg_max(TRY_CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMPTZ), record_seq) AS created_at
  FROM recs WHERE kind = 'incident' AND json_extract_string(payload, '$.id') IS NOT NULL GROUP BY 1
),
windows AS (
  SELECT ws AS window_start, least(ws + INTERVAL 7 DAY, TIMESTAMP '2026-06-30 00:00:00') AS window_end
  FROM generate_series(TIMESTAMP '2026-01-01 00:00:00', TIMESTAMP '2026-06-29 23:59:59', INTERVAL 7 DAY) t(ws)
)
SELECT s.service_id, w.window_start, w.window_end,
       CAST(count(DISTINCT i.id) AS BIGINT) AS incidents
FROM services s CROSS JOIN windows w
LEFT JOIN inc i ON i.service_id = s.service_id
  AND timezone('UTC', i.created_at) >= w.window_start AND timezone('UTC', i.created_at) < w.window_end
GROUP BY 1, 2, 3
