SELECT dataset_id,
       concat(platform, '.', database_name, '.', coalesce(schema_name, 'public'), '.', name)
           AS qualified_name,
       coalesce(owner, '') AS owner, coalesce(freshness_sla_hours, 24) AS sla_hours,
       coalesce(len(column_list), 0)::INT AS column_count,
       coalesce(list_bool_or([entry.is_pii FOR entry IN column_list]), false) AS has_pii
FROM catalog_datasets
