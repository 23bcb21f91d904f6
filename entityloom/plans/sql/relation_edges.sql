-- Distinct typed edges of the relations each blueprint declares.
WITH decl AS (
    SELECT DISTINCT b.blueprint, r.name AS relation, r.target AS dst_blueprint, coalesce(r.required, false) AS required
    FROM blueprints b, (SELECT unnest(b.relations) AS r)
),
rels AS (
    SELECT c.blueprint AS src_blueprint, c.identifier AS src_identifier, x.rel.name AS relation, x.rel.targets AS targets
    FROM catalog_entities c, (SELECT unnest(c.relations) AS rel) x
),
targets AS (
    SELECT src_blueprint, src_identifier, relation, t.dst_identifier
    FROM rels, (SELECT unnest(rels.targets) AS dst_identifier) t
)
SELECT DISTINCT t.src_blueprint, t.src_identifier, t.relation, d.dst_blueprint, t.dst_identifier, d.required
FROM targets t
JOIN decl d ON d.blueprint = t.src_blueprint AND d.relation = t.relation
WHERE t.dst_identifier IS NOT NULL AND t.dst_identifier <> ''
