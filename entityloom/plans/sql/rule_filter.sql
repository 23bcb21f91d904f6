-- Catalog rows of pull requests or issues that are open or platform keys, written by the git or tracker sync.
SELECT DISTINCT blueprint, identifier, owner
FROM catalog_entities
WHERE blueprint IN ('pull_request', 'issue')
  AND ((json_type(properties, '$.status') = 'VARCHAR' AND properties->>'$.status' = 'open')
       OR contains(identifier, 'PLAT-'))
  AND (owner = 'git-sync' OR owner = 'tracker-sync')
