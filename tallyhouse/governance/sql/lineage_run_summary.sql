SELECT source_id, target_id, process_name, process_type, s.name AS source_name,
       t.name AS target_name, count(*) AS run_count, sum(records_in)::BIGINT AS records_in,
       sum(records_out)::BIGINT AS records_out, max(executed_at) AS last_executed_at
FROM (SELECT DISTINCT * FROM lineage_runs) r
LEFT JOIN catalog_datasets s ON s.dataset_id = source_id
LEFT JOIN catalog_datasets t ON t.dataset_id = target_id
GROUP BY ALL
