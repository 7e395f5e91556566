WITH monthly AS (
    SELECT coalesce(category, 'Unknown') AS category,
           date_trunc('month', order_day)::DATE AS order_month,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM {{ enriched_orders }}
    WHERE order_day IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, lag(order_month) OVER w AS previous_month, lag(revenue) OVER w AS previous_revenue,
       (revenue - previous_revenue)::DECIMAL(18, 2) AS revenue_change,
       100 * revenue_change::DOUBLE / nullif(abs(previous_revenue), 0) AS change_pct
FROM monthly
WINDOW w AS (PARTITION BY category ORDER BY order_month)
