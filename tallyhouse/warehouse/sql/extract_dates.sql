SELECT load_date, row_number() OVER w AS extract_no, lag(load_date) OVER w AS previous_date,
       lead(load_date) OVER w AS next_date
FROM (SELECT DISTINCT load_date FROM customer_snapshots)
WINDOW w AS (ORDER BY load_date)
