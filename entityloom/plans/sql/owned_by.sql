-- Catalog rows written by git-sync and last updated before the run.
SELECT DISTINCT blueprint, identifier, updated_at, is_stub
FROM catalog_entities
WHERE owner = 'git-sync' AND updated_at < TIMESTAMP '2026-06-29 00:00:00'
