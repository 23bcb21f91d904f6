-- Each repository with the sorted distinct ids of its deployments.
WITH recs AS (
  SELECT * FROM raw_records
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
),
repos AS (
  SELECT DISTINCT TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS repo_id FROM recs
  WHERE kind = 'repository' AND TRY_CAST(json_extract(payload, '$.id') AS BIGINT) IS NOT NULL
),
deps AS (
  SELECT DISTINCT TRY_CAST(json_extract(payload, '$.repository.id') AS BIGINT) AS repo_id,
         TRY_CAST(json_extract(payload, '$.id') AS BIGINT) AS dep_id
  FROM recs WHERE kind = 'deployment' AND TRY_CAST(json_extract(payload, '$.id') AS BIGINT) IS NOT NULL
)
SELECT r.repo_id, coalesce(list_sort(list(d.dep_id) FILTER (WHERE d.dep_id IS NOT NULL)), []::BIGINT[]) AS deployment_ids
FROM repos r LEFT JOIN deps d USING (repo_id)
GROUP BY r.repo_id
