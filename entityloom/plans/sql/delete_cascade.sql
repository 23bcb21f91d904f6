-- Manually owned rows and, transitively, every row holding a required relation to a deleted row;
-- depth is the breadth-first distance from the nearest seed.
WITH RECURSIVE required AS (
    SELECT DISTINCT b.blueprint, r.name AS relation, r.target AS dst_blueprint
    FROM blueprints b, (SELECT unnest(b.relations) AS r)
    WHERE coalesce(r.required, false)
),
rels AS (
    SELECT c.blueprint, c.identifier, x.rel.name AS relation, x.rel.targets AS targets
    FROM catalog_entities c, (SELECT unnest(c.relations) AS rel) x
),
edges AS (
    SELECT DISTINCT r.blueprint AS src_blueprint, r.identifier AS src_identifier, q.dst_blueprint, t.dst_identifier
    FROM rels r, (SELECT unnest(r.targets) AS dst_identifier) t, required q
    WHERE q.blueprint = r.blueprint AND q.relation = r.relation
),
walk(blueprint, identifier, depth) AS (
    SELECT DISTINCT blueprint, identifier, 0 FROM catalog_entities WHERE owner = 'manual'
    UNION
    SELECT e.src_blueprint, e.src_identifier, w.depth + 1
    FROM walk w
    JOIN edges e ON e.dst_blueprint = w.blueprint AND e.dst_identifier = w.identifier
    WHERE w.depth < 64
)
SELECT blueprint, identifier, CAST(min(depth) AS INTEGER) AS depth
FROM walk
GROUP BY 1, 2
