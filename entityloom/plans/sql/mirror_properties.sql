-- Each pull request's repository language, read from the repository its first repository target names.
WITH cat AS (
    SELECT DISTINCT ON (blueprint, identifier) * FROM catalog_entities
),
pr AS (
    SELECT identifier,
           list_filter(relations, lambda r: r.name = 'repository')[-1].targets[1] AS target
    FROM cat
    WHERE blueprint = 'pull_request'
),
repo AS (
    SELECT identifier, properties FROM cat WHERE blueprint = 'repository'
)
SELECT pr.identifier,
       CASE WHEN json_type(repo.properties, '$.language') = 'VARCHAR' THEN repo.properties->>'$.language'
            WHEN json_type(repo.properties, '$.language') = 'NULL' THEN NULL
            ELSE json_extract(repo.properties, '$.language')::VARCHAR END AS repository_language
FROM pr
LEFT JOIN repo ON repo.identifier = pr.target
