-- Successful cloud audit calls as catalog actions on cloud resources.
WITH routed AS (
    SELECT DISTINCT q.entry_id, q.payload
    FROM queue_entries q
    JOIN webhook_routes w
      ON lower(regexp_replace(q.webhook_path, '/$', '')) = lower(w.path)
    WHERE w.integration = 'cloud-sync' AND json_valid(q.payload)
),
calls AS (
    SELECT entry_id,
           payload->>'$.detail.errorCode' AS error_code,
           payload->>'$.detail.eventName' AS name,
           payload->>'$.detail.responseElements.arn' AS identifier,
           payload->>'$.detail.recipientAccountId' AS account,
           payload->>'$.detail.region' AS region
    FROM routed
)
SELECT entry_id, 'cloud_resource' AS kind, identifier, account, region,
       CASE WHEN starts_with(name, 'Delete') THEN 'delete' ELSE 'upsert' END AS action
FROM calls
WHERE error_code IS NULL
  AND (starts_with(name, 'Create') OR starts_with(name, 'Update') OR starts_with(name, 'Tag')
       OR starts_with(name, 'Delete'))
  AND coalesce(identifier, '') <> '' AND coalesce(account, '') <> '' AND coalesce(region, '') <> ''
