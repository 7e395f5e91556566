SELECT dataset_id, name, owner, coalesce(freshness_sla_hours, 24) AS sla_hours,
       max(executed_at) AS last_update,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(last_update)) / 3600e6
           AS age_hours,
       CASE WHEN age_hours > sla_hours THEN 'stale' WHEN age_hours <= sla_hours THEN 'fresh'
            ELSE 'never_updated' END AS state
FROM catalog_datasets
LEFT JOIN lineage_runs
  ON target_id = dataset_id AND executed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY dataset_id, name, owner, freshness_sla_hours
