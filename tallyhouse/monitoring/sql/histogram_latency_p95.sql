WITH buckets AS (
    SELECT endpoint, time_bucket(INTERVAL 5 MINUTE, scraped_at) AS window_start, le,
           max(sum(increase)) OVER (PARTITION BY endpoint, window_start ORDER BY le) AS raised
    FROM {{ sample_increases }}
    WHERE metric_name = 'api_request_latency_seconds_bucket' AND NOT isnan(le)
    GROUP BY endpoint, window_start, le
),
listed AS (
    SELECT endpoint, window_start, max(raised) AS request_count,
           list_prepend(0, list(le ORDER BY le)) AS bounds,
           list_prepend(0, list(raised ORDER BY le)) AS counts
    FROM buckets
    GROUP BY endpoint, window_start
    HAVING request_count > 0
),
placed AS (SELECT *, len([c FOR c IN counts IF c < 0.95 * request_count]) AS n FROM listed)
SELECT endpoint, window_start, request_count,
       bounds[n] + if(isinf(bounds[n + 1]), 0, (bounds[n + 1] - bounds[n])
           * (0.95 * request_count - counts[n]) / (counts[n + 1] - counts[n])) AS p95_seconds
FROM placed
