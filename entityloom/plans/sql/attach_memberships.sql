-- Each team with the sorted distinct logins of its members that are known users.
WITH recs AS (
  SELECT * FROM raw_records
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
),
teams AS (
  SELECT json_extract_string(payload, '$.id') AS team_id, arg_max(payload, record_seq) AS payload
  FROM recs WHERE kind = 'team' AND json_extract_string(payload, '$.id') IS NOT NULL GROUP BY 1
),
members AS (
  SELECT team_id, unnest(CAST(json_extract(payload, '$.members') AS VARCHAR[])) AS user_id FROM teams
),
users AS (
  SELECT json_extract_string(payload, '$.id') AS user_id, arg_max(json_extract_string(payload, '$.login'), record_seq) AS login
  FROM recs WHERE kind = 'user' AND json_extract_string(payload, '$.id') IS NOT NULL GROUP BY 1
),
found AS (
  SELECT m.team_id, u.user_id, u.login FROM members m JOIN users u USING (user_id)
)
SELECT t.team_id,
       coalesce(list_sort(list(DISTINCT f.login) FILTER (WHERE f.login IS NOT NULL)), []::VARCHAR[]) AS member_logins,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS member_count
FROM teams t LEFT JOIN found f USING (team_id)
GROUP BY t.team_id
