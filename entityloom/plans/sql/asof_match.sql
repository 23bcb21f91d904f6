-- Each deployment record with the newest commit of its repository at or before its creation time.
WITH deps AS (
  SELECT record_seq, TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS deployment_id,
         json_extract_string(payload, '$.repository.full_name') AS repo,
         timezone('UTC', TRY_CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMPTZ)) AS created_at
  FROM raw_records WHERE kind = 'deployment' AND json_valid(payload) AND json_type(payload) = 'OBJECT' AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
),
ok AS (SELECT * FROM deps WHERE deployment_id IS NOT NULL AND repo IS NOT NULL AND created_at IS NOT NULL),
m AS (
  SELECT d.record_seq, arg_max(c.commit_sha, (c.committed_at, c.commit_sha)) AS commit_sha,
         max(c.committed_at) AS committed_at
  FROM ok d JOIN commits c ON c.repo = d.repo AND c.committed_at <= d.created_at
  GROUP BY d.record_seq
)
SELECT d.record_seq, d.deployment_id, m.commit_sha, m.committed_at FROM ok d LEFT JOIN m USING (record_seq)
