-- Per sync run: max, exact median and mean of CPU, memory and latency, and response size totals.
SELECT run_id,
       max(cpu_percent) AS cpu_max, median(cpu_percent) AS cpu_median, avg(cpu_percent) AS cpu_mean,
       CAST(floor(max(memory_mb)) AS BIGINT) AS memory_max, median(memory_mb) AS memory_median, avg(memory_mb) AS memory_mean,
       max(latency_ms) AS latency_max, median(latency_ms) AS latency_median, avg(latency_ms) AS latency_mean,
       CAST(coalesce(sum(response_bytes), 0) AS BIGINT) AS bytes_total,
       coalesce(avg(response_bytes), 0) AS bytes_mean,
       coalesce(median(CAST(response_bytes AS DOUBLE)), 0) AS bytes_median
FROM monitor_samples GROUP BY run_id
