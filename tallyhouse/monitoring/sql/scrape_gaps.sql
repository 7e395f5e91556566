WITH spans AS (
    SELECT instance, scraped_at AS gap_start,
           lead(scraped_at) OVER (PARTITION BY instance ORDER BY scraped_at) AS gap_end,
           epoch_us(coalesce(gap_end, TIMESTAMPTZ '2025-07-01 00:00:00+00')) - epoch_us(gap_start)
               AS micros
    FROM (SELECT DISTINCT instance, scraped_at FROM metric_samples)
)
SELECT instance, gap_start, gap_end, micros / 1e6 AS gap_seconds,
       (micros - 7500000) // 15000000 AS missed_scrapes, gap_end IS NULL AS is_open
FROM spans
WHERE micros >= 22500000
