WITH dates AS {{ extract_dates }},
extracts AS (SELECT DISTINCT * FROM customer_snapshots JOIN dates USING (load_date))
SELECT coalesce(b.load_date, a.next_date) AS load_date,
       coalesce(b.customer_id, a.customer_id) AS customer_id,
       coalesce(a.load_date, b.previous_date) AS previous_date,
       CASE WHEN a.customer_id IS NULL THEN 'added'
            WHEN b.customer_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       list_filter([
           if(a.country IS DISTINCT FROM b.country, 'country', NULL),
           if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
           if(a.email IS DISTINCT FROM b.email, 'email', NULL),
           if(a.name IS DISTINCT FROM b.name, 'name', NULL)
       ], lambda c: c IS NOT NULL AND a.customer_id = b.customer_id) AS changed_columns
FROM (SELECT * FROM extracts WHERE next_date IS NOT NULL) a
FULL JOIN (SELECT * FROM extracts WHERE previous_date IS NOT NULL) b
  ON a.customer_id = b.customer_id AND a.next_date = b.load_date
WHERE change <> 'changed' OR len(changed_columns) > 0
