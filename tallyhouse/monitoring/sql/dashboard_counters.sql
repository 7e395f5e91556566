WITH aged AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(scraped_at) AS age
    FROM {{ sample_increases }}
    WHERE age >= 0 AND age < 3600e6
)
SELECT instance,
       coalesce(sum(increase) FILTER (metric_name = 'api_cache_hits_total'), 0) AS cache_hits_1h,
       coalesce(sum(increase) FILTER (metric_name = 'api_cache_misses_total'), 0)
           AS cache_misses_1h,
       coalesce(sum(increase) FILTER (
           metric_name = 'api_requests_total' AND status LIKE '5__' AND age < 300e6
       ), 0) AS errors_5m
FROM (SELECT DISTINCT instance FROM metric_samples) i LEFT JOIN aged USING (instance)
GROUP BY instance
