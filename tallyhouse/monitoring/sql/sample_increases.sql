WITH samples AS (
    SELECT * EXCLUDE (sample_value), max(sample_value) AS value
    FROM metric_samples
    WHERE isfinite(sample_value)
    GROUP BY ALL
)
SELECT *, if(value < lag(value) OVER w, value, value - lag(value) OVER w) AS increase
FROM samples
WINDOW w AS (PARTITION BY metric_name, instance, endpoint, status, le ORDER BY scraped_at)
QUALIFY increase IS NOT NULL
