SELECT endpoint, date_trunc('minute', requested_at) AS minute_start, count(*) AS request_count,
       count(*) / 60 AS requests_per_second,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (cache_result = 'hit') AS cache_hits,
       count(*) FILTER (cache_result = 'miss') AS cache_misses
FROM (SELECT DISTINCT * FROM api_requests)
GROUP BY endpoint, minute_start
