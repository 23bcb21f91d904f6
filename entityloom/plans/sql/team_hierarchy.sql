-- Team tree from parent links: root, depth and root-to-team path; teams on or behind a cycle get nulls.
WITH RECURSIVE landed AS (
    SELECT record_seq, payload->>'$.id' AS team_id, payload->>'$.parent.id' AS parent_id
    FROM raw_records
    WHERE kind = 'team' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
),
teams AS (
    SELECT team_id, arg_max(parent_id, record_seq) AS parent_id
    FROM landed
    WHERE team_id IS NOT NULL AND team_id <> ''
    GROUP BY team_id
),
walk(team_id, cur, chain, state) AS (
    SELECT team_id, team_id, [team_id], 'open' FROM teams
    UNION ALL
    SELECT w.team_id,
           CASE WHEN nxt.team_id IS NULL OR list_contains(w.chain, nxt.team_id) THEN w.cur ELSE nxt.team_id END,
           CASE WHEN nxt.team_id IS NULL OR list_contains(w.chain, nxt.team_id) THEN w.chain
                ELSE list_append(w.chain, nxt.team_id) END,
           CASE WHEN nxt.team_id IS NULL THEN 'root'
                WHEN list_contains(w.chain, nxt.team_id) THEN 'cycle'
                ELSE 'open' END
    FROM walk w
    JOIN teams cur ON cur.team_id = w.cur
    LEFT JOIN teams nxt ON nxt.team_id = cur.parent_id
    WHERE w.state = 'open'
)
SELECT w.team_id,
       t.parent_id,
       CASE WHEN w.state = 'root' THEN w.chain[-1] END AS root_id,
       CASE WHEN w.state = 'root' THEN CAST(len(w.chain) - 1 AS INTEGER) END AS depth,
       CASE WHEN w.state = 'root' THEN array_to_string(list_reverse(w.chain), '/') END AS path
FROM walk w
JOIN teams t ON t.team_id = w.team_id
WHERE w.state <> 'open'
