SELECT endpoint, date_trunc('minute', scraped_at) AS minute_start, sum(increase) AS request_count,
       sum(increase) / 60 AS requests_per_second
FROM {{ sample_increases }}
WHERE metric_name = 'api_requests_total'
GROUP BY endpoint, minute_start
