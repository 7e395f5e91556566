WITH RECURSIVE links AS (SELECT DISTINCT source_id, target_id FROM lineage_runs),
paths (dataset_id, upstream_id, hops) USING KEY (dataset_id, upstream_id) AS (
    SELECT target_id, source_id, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.dataset_id, l.source_id, p.hops + 1
    FROM paths p
    JOIN links l ON l.target_id = p.upstream_id
    ANTI JOIN recurring.paths known
      ON known.dataset_id = p.dataset_id AND known.upstream_id = l.source_id
)
SELECT * FROM paths
