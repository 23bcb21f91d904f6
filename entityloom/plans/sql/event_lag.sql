-- Per route: deliveries and mean and max lag in milliseconds from enqueue to 2026-07-01.
WITH e AS (
  SELECT r.path,
         greatest(round((1782864000000000000::HUGEINT - TRY_CAST(trim(q.queued_at_ns) AS HUGEINT)) / 1000000.0, 2), 0) AS lag
  FROM queue_entries q JOIN webhook_routes r
    ON lower(regexp_replace(q.webhook_path, '/$', '')) = lower(regexp_replace(r.path, '/$', ''))
)
SELECT r.path, CAST(count(e.path) AS BIGINT) AS deliveries, avg(e.lag) AS mean_lag_ms, max(e.lag) AS max_lag_ms
FROM webhook_routes r LEFT JOIN e USING (path) GROUP BY r.path
