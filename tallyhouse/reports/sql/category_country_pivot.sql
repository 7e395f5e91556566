SELECT category,
       sum(total_amount) FILTER (country = 'UK')::DECIMAL(18, 2) AS revenue_uk,
       sum(total_amount) FILTER (country = 'IE')::DECIMAL(18, 2) AS revenue_ie,
       sum(total_amount) FILTER (country = 'NL')::DECIMAL(18, 2) AS revenue_nl,
       sum(total_amount) FILTER (country = 'ES')::DECIMAL(18, 2) AS revenue_es,
       sum(total_amount) FILTER (country = 'IS')::DECIMAL(18, 2) AS revenue_is,
       sum(total_amount) FILTER (country NOT IN ('UK', 'IE', 'NL', 'ES', 'IS'))::DECIMAL(18, 2)
           AS revenue_other,
       sum(total_amount)::DECIMAL(18, 2) AS revenue_total
FROM {{ star_orders }}
GROUP BY category
