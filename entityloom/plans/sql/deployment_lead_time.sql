-- First commit, commit count since the previous deployment, and lead time in hours, per deployment.
WITH recs AS (SELECT * FROM raw_records WHERE kind = 'deployment' AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))),
deps AS (
  SELECT TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS deployment_id, arg_max(payload, record_seq) AS payload
  FROM recs WHERE TRY_CAST(json_extract(payload, '$.id') AS BIGINT) IS NOT NULL GROUP BY 1
),
d AS (
  SELECT deployment_id, json_extract_string(payload, '$.repository.full_name') AS repository,
         lower(json_extract_string(payload, '$.environment')) AS environment,
         json_extract_string(payload, '$.sha') AS sha,
         timezone('UTC', TRY_CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMPTZ)) AS created_at
  FROM deps
),
d2 AS (SELECT * FROM d WHERE created_at IS NOT NULL),
p AS (
  SELECT d2.*, c.committed_at AS sha_time,
         lag(sha) OVER (PARTITION BY repository, environment ORDER BY created_at, deployment_id) AS prev_sha
  FROM d2 LEFT JOIN commits c ON c.commit_sha = d2.sha
),
q AS (SELECT p.*, c.committed_at AS prev_time FROM p LEFT JOIN commits c ON c.commit_sha = p.prev_sha),
r AS (
  SELECT q.deployment_id, count(c.commit_sha) AS n,
         arg_min(c.commit_sha, (c.committed_at, c.commit_sha)) AS first_sha, min(c.committed_at) AS first_time
  FROM q JOIN commits c ON c.repo = q.repository AND c.committed_at > q.prev_time AND c.committed_at <= q.sha_time
  WHERE q.prev_time IS NOT NULL AND q.sha_time IS NOT NULL
  GROUP BY q.deployment_id
)
SELECT q.deployment_id,
       coalesce(r.first_sha, q.sha) AS first_sha,
       CAST(coalesce(r.n, 1) AS BIGINT) AS commit_count,
       CASE WHEN q.sha_time IS NULL THEN NULL
            ELSE floor((epoch_us(q.created_at) - epoch_us(coalesce(r.first_time, q.sha_time))) / 3600000000.0 * 100) / 100 END
         AS lead_time_hours
FROM q LEFT JOIN r USING (deployment_id)
