SELECT d.dataset_id, d.name, count(*) FILTER (hops = 1) AS direct_count,
       count(hops) AS downstream_count, coalesce(max(hops), 0) AS max_hops,
       count(DISTINCT nullif(reached.owner, '')) AS owner_count
FROM catalog_datasets d
LEFT JOIN {{ lineage_upstream }} p ON p.upstream_id = d.dataset_id
LEFT JOIN catalog_datasets reached ON reached.dataset_id = p.dataset_id
GROUP BY d.dataset_id, d.name
