SELECT endpoint, time_bucket(INTERVAL 5 MINUTE, requested_at) AS window_start,
       count(*) AS request_count, quantile_cont(latency_seconds, 0.5) AS p50,
       quantile_cont(latency_seconds, 0.95) AS p95, quantile_cont(latency_seconds, 0.99) AS p99
FROM (SELECT DISTINCT * FROM api_requests)
WHERE isfinite(latency_seconds)
GROUP BY endpoint, window_start
