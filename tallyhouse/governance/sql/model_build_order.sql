WITH RECURSIVE reach AS MATERIALIZED {{ lineage_upstream }},
cyclic AS (
    SELECT a.dataset_id
    FROM reach a JOIN reach b ON a.dataset_id = b.upstream_id AND a.upstream_id = b.dataset_id
    WHERE a.dataset_id <> a.upstream_id
),
nodes AS (
    SELECT dataset_id, dataset_id IN (SELECT dataset_id FROM catalog_datasets) AS in_catalog,
           dataset_id IN (SELECT dataset_id FROM reach WHERE upstream_id IN (FROM cyclic))
               AS blocked
    FROM (
        SELECT dataset_id FROM catalog_datasets
        UNION SELECT unnest([source_id, target_id]) FROM lineage_runs
    )
),
chains (dataset_id, links) AS (
    SELECT dataset_id, 0 FROM nodes WHERE NOT blocked
    UNION
    SELECT target_id, links + 1
    FROM chains c
    JOIN lineage_runs ON source_id = c.dataset_id AND source_id <> target_id
    JOIN nodes n ON n.dataset_id = target_id AND NOT blocked
)
SELECT dataset_id, in_catalog, blocked, max(links) AS wave
FROM nodes LEFT JOIN chains USING (dataset_id)
GROUP BY ALL
