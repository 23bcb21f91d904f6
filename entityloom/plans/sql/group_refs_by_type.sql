-- Each service's references (teams, then the escalation policy) split by type, first-seen order, no repeats.
WITH svc AS (
    SELECT payload->>'$.id' AS service_id, arg_max(payload, record_seq) AS payload
    FROM raw_records
    WHERE kind = 'service' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
    GROUP BY 1
),
refs AS (
    SELECT s.service_id, r.pos, r.ref->>'$.type' AS type, r.ref->>'$.id' AS id
    FROM svc s,
         (SELECT unnest(list_concat(coalesce(json_extract(s.payload, '$.teams[*]'), []),
                                    [json_extract(s.payload, '$.escalation_policy')])) AS ref,
                 generate_subscripts(list_concat(coalesce(json_extract(s.payload, '$.teams[*]'), []),
                                                 [json_extract(s.payload, '$.escalation_policy')]), 1) AS pos) r
),
firsts AS (
    SELECT service_id, type, id, min(pos) AS pos
    FROM refs
    WHERE id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT s.service_id,
       coalesce((SELECT list(f.id ORDER BY f.pos) FROM firsts f
                 WHERE f.service_id = s.service_id AND f.type = 'team_reference'), []) AS team_ids,
       coalesce((SELECT list(f.id ORDER BY f.pos) FROM firsts f
                 WHERE f.service_id = s.service_id AND f.type = 'escalation_policy_reference'), []) AS policy_ids
FROM svc s
WHERE s.service_id IS NOT NULL
