-- Each entity whose declared relation names a target with no catalog row, with that target.
WITH decl AS (
    SELECT DISTINCT b.blueprint, r.name AS relation, r.target AS dst_blueprint
    FROM blueprints b, (SELECT unnest(b.relations) AS r)
),
rels AS (
    SELECT c.blueprint AS src_blueprint, c.identifier AS src_identifier, x.rel.name AS relation, x.rel.targets AS targets
    FROM catalog_entities c, (SELECT unnest(c.relations) AS rel) x
),
edges AS (
    SELECT DISTINCT r.src_blueprint, r.src_identifier, d.dst_blueprint, t.dst_identifier
    FROM rels r, (SELECT unnest(r.targets) AS dst_identifier) t, decl d
    WHERE d.blueprint = r.src_blueprint AND d.relation = r.relation
      AND t.dst_identifier IS NOT NULL AND t.dst_identifier <> ''
)
SELECT e.src_blueprint, e.src_identifier, e.dst_blueprint, e.dst_identifier
FROM edges e
WHERE NOT EXISTS (
    SELECT 1 FROM catalog_entities c WHERE c.blueprint = e.dst_blueprint AND c.identifier = e.dst_identifier
)
