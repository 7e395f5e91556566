WITH newest AS (
    SELECT DISTINCT * FROM customer_snapshots
    WHERE load_date = (SELECT max(load_date) FROM customer_snapshots)
)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'only_before'
            WHEN a.customer_id IS NULL THEN 'only_after'
            ELSE 'changed' END AS outcome,
       list_filter([
           if(a.country IS DISTINCT FROM b.country, 'country', NULL),
           if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
           if(a.email IS DISTINCT FROM b.email, 'email', NULL),
           if(a.name IS DISTINCT FROM b.name, 'name', NULL)
       ], lambda c: c IS NOT NULL AND a.customer_id = b.customer_id) AS changed_columns
FROM newest a
FULL JOIN shop_customers b ON a.customer_id = b.customer_id
WHERE outcome <> 'changed' OR len(changed_columns) > 0
