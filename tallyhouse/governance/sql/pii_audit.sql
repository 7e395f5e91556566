SELECT dataset_id, place::INT AS column_position, name AS dataset_name, platform, owner,
       entry.name AS column_name, entry.pii_type AS pii_type
FROM (
    SELECT *, unnest(column_list) AS entry, generate_subscripts(column_list, 1) AS place
    FROM catalog_datasets
)
WHERE entry.is_pii
