SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}') AND order_date NOT LIKE '%/0000'
         THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_date,
    CASE WHEN regexp_full_match(stock_date, '\d\d?/\d\d?/\d{4}') AND stock_date NOT LIKE '%/0000'
         THEN try_strptime(stock_date, '%m/%d/%Y')::DATE END AS stock_date
)
FROM order_lines
