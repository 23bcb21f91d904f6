-- Five most recently created pull requests per repository since 2026-06-01.
WITH recs AS (
  SELECT * FROM raw_records
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
),
prs AS (
  SELECT json_extract_string(payload, '$.id') AS id,
         arg_max(json_extract_string(payload, '$.repository.full_name'), record_seq) AS repository,
         arg_max(TRY_CAST(json_extract(payload, '$.id') AS BIGINT), record_seq) AS pr_id,
         arg_max(timezone('UTC', TRY_CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMPTZ)), record_seq) AS created_at
  FROM recs WHERE kind = 'pull_request' AND json_extract_string(payload, '$.id') IS NOT NULL GROUP BY 1
)
SELECT repository, CAST(rn AS INTEGER) AS rank, pr_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY repository ORDER BY created_at DESC, pr_id DESC) AS rn
  FROM prs WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00')
WHERE rn <= 5
