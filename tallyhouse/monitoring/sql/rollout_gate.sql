SELECT service, time_bucket(INTERVAL 2 MINUTE, evaluated_at) AS gate_start,
       count(*)::INT AS evaluations,
       count(*) FILTER (100 * (requests - errors) < 95 * requests)::INT AS success_failures,
       count(*) FILTER (100 * errors >= requests)::INT AS error_failures,
       success_failures <= 1 AS success_ok, error_failures <= 1 AS error_ok,
       success_ok AND error_ok AS promote
FROM {{ service_evaluations }}
GROUP BY service, gate_start
