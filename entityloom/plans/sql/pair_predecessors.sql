-- Each deployment with the commit of the deployment before it in its repository and environment.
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
)
SELECT deployment_id, repository, environment, sha,
       lag(sha) OVER (PARTITION BY repository, environment ORDER BY created_at, deployment_id) AS previous_sha
FROM d
