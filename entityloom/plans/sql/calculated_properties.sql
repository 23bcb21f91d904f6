-- Pull request rows as a typed table, one column per declared property.
WITH cat AS (
    SELECT DISTINCT ON (blueprint, identifier) * FROM catalog_entities WHERE blueprint = 'pull_request'
)
SELECT identifier,
       CASE WHEN json_type(properties, '$.status') = 'VARCHAR' THEN properties->>'$.status'
            WHEN json_type(properties, '$.status') IN ('NULL', 'ARRAY', 'OBJECT') THEN NULL
            ELSE CAST(json_extract(properties, '$.status') AS VARCHAR) END AS status,
       CASE WHEN json_type(properties, '$.creator') = 'VARCHAR' THEN properties->>'$.creator'
            WHEN json_type(properties, '$.creator') IN ('NULL', 'ARRAY', 'OBJECT') THEN NULL
            ELSE CAST(json_extract(properties, '$.creator') AS VARCHAR) END AS creator,
       CASE WHEN json_type(properties, '$.reviewers') = 'ARRAY'
            THEN json_extract_string(properties, '$.reviewers[*]') END AS reviewers,
       CASE WHEN json_type(properties, '$.comment_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract(properties, '$.comment_count') AS DOUBLE)
            WHEN json_type(properties, '$.comment_count') = 'VARCHAR'
            THEN TRY_CAST(properties->>'$.comment_count' AS DOUBLE) END AS comment_count,
       CASE WHEN json_type(properties, '$.merged_at') = 'VARCHAR' THEN properties->>'$.merged_at'
            WHEN json_type(properties, '$.merged_at') IN ('NULL', 'ARRAY', 'OBJECT') THEN NULL
            ELSE CAST(json_extract(properties, '$.merged_at') AS VARCHAR) END AS merged_at
FROM cat
