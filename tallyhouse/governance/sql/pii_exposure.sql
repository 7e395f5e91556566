WITH flagged AS (SELECT DISTINCT dataset_id FROM {{ pii_audit }}),
reached (dataset_id, hops, origin_id) AS (
    SELECT dataset_id, 0, dataset_id FROM flagged
    UNION ALL
    SELECT dataset_id, hops, upstream_id
    FROM {{ lineage_upstream }}
    WHERE upstream_id IN (FROM flagged)
)
SELECT dataset_id, hops, origin_id, name, owner
FROM reached LEFT JOIN catalog_datasets USING (dataset_id)
QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY hops, origin_id) = 1
