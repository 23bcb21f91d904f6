-- Idle cost of each cluster and day spread over its other allocations in proportion to their cost.
WITH c AS (
  SELECT *, coalesce(cpu_cost, 0) + coalesce(ram_cost, 0) + coalesce(pv_cost, 0) + coalesce(network_cost, 0)
            + coalesce(gpu_cost, 0) AS cost
  FROM cost_allocations
),
s AS (
  SELECT cluster, window_start,
         sum(CASE WHEN namespace = '__idle__' THEN cost ELSE 0 END) AS idle,
         sum(CASE WHEN namespace <> '__idle__' THEN cost ELSE 0 END) AS busy
  FROM c GROUP BY 1, 2
)
SELECT c.window_start, c.cluster, c.namespace, c.cost,
       CASE WHEN s.busy = 0 THEN 0 ELSE s.idle * c.cost / s.busy END AS share,
       c.cost + CASE WHEN s.busy = 0 THEN 0 ELSE s.idle * c.cost / s.busy END AS total
FROM c JOIN s USING (cluster, window_start) WHERE c.namespace <> '__idle__'
