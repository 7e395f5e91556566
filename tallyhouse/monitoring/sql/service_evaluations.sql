WITH covered AS (
    SELECT service, status, time_bucket(INTERVAL 30 SECOND, requested_at)
           + to_seconds(unnest([30, 60, 90, 120])) AS evaluated_at
    FROM (SELECT DISTINCT * FROM api_requests)
    WHERE service IS NOT NULL
)
SELECT service, evaluated_at, count(*) AS requests,
       count(*) FILTER (status BETWEEN 500 AND 599) AS errors
FROM covered
GROUP BY service, evaluated_at
