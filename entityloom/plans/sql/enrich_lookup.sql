-- Each pull request with the name and language of its repository; the latest repository record of an id wins.
WITH objects AS (
    SELECT * FROM raw_records WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
),
repos AS (
    SELECT try_cast(payload->>'$.id' AS BIGINT) AS repo_id, arg_max(payload, record_seq) AS payload
    FROM objects
    WHERE kind = 'repository' AND try_cast(payload->>'$.id' AS BIGINT) IS NOT NULL
    GROUP BY 1
)
SELECT p.record_seq,
       try_cast(p.payload->>'$.repository.id' AS BIGINT) AS repo_id,
       r.payload->>'$.full_name' AS repo_name,
       CASE WHEN r.repo_id IS NOT NULL AND coalesce(r.payload->>'$.language', '') = '' THEN 'unknown'
            ELSE r.payload->>'$.language' END AS repo_language
FROM objects p
LEFT JOIN repos r ON r.repo_id = try_cast(p.payload->>'$.repository.id' AS BIGINT)
WHERE p.kind = 'pull_request'
