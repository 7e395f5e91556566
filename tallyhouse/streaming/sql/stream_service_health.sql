SELECT *, 100 * (requests - errors) >= 95 * requests AS success_ok,
       100 * errors < requests AS error_ok
FROM {{ service_evaluations }}
