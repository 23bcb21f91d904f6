-- Daily cost per cluster and team label; idle capacity under its cluster with no team.
SELECT window_start, cluster,
       CASE WHEN namespace = '__idle__' THEN NULL
            ELSE list_filter(labels, lambda l: l.key = 'team')[1].value END AS team,
       sum(cpu_cost + coalesce(ram_cost, 0) + pv_cost + network_cost + coalesce(gpu_cost, 0)) AS total
FROM cost_allocations GROUP BY 1, 2, 3
