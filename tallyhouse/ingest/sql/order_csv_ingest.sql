WITH records AS (
    SELECT file_id, line_no, load_date,
           [
               nullif(trim(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ' '), '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] AS c
    FROM order_csv_lines
    WHERE line_no > 1 AND regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),){8}')
)
SELECT file_id, line_no, load_date,
       try_cast(regexp_extract(c[1], '^-?\d+$') AS BIGINT) AS order_id,
       try_cast(regexp_extract(c[2], '^-?\d+$') AS BIGINT) AS customer_id,
       try_cast(regexp_extract(c[3], '^-?\d+$') AS BIGINT) AS product_id,
       try_cast(regexp_extract(c[4], '^-?\d+$') AS INT) AS quantity,
       try_cast(regexp_extract(c[5], '^-?\d+(\.\d\d?)?$') AS DECIMAL(10, 2)) AS unit_price,
       try_cast(regexp_extract(c[6], '^-?\d+(\.\d\d?)?$') AS DECIMAL(10, 2)) AS total_amount,
       c[7] AS status,
       try_cast(
           regexp_extract(c[8], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP
       ) AT TIME ZONE 'UTC' AS order_date,
       (list_count(c) - list_count([
           order_id::TEXT, customer_id::TEXT, product_id::TEXT, quantity::TEXT,
           unit_price::TEXT, total_amount::TEXT, status, order_date::TEXT
       ]))::INT AS bad_cells
FROM records
