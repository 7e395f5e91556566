SELECT load_date, file_id,
       bool_or(line_no = 1 AND line =
           'order_id,customer_id,product_id,quantity,unit_price,total_amount,status,order_date'
       ) AS header_ok,
       count(*) FILTER (line_no > 1 AND replace(line, ' ', '') <> '') AS data_rows,
       header_ok AND data_rows > 0 AS file_ok,
       bool_and(file_ok) OVER (PARTITION BY load_date) AS day_ok
FROM order_csv_lines
GROUP BY load_date, file_id
