SELECT order_number, order_line_item, count(*) AS copies,
       count(DISTINCT (order_date, stock_date, product_key, customer_key, territory_key,
                       order_quantity)) AS versions,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       max(order_quantity) FILTER (load_date = last_load) AS latest_quantity,
       (coalesce(sum(order_quantity), 0) - coalesce(latest_quantity, 0))::BIGINT AS surplus_units
FROM (
    SELECT *, max(load_date) OVER (PARTITION BY order_number, order_line_item) AS last_load
    FROM order_lines
    WHERE order_number IS NOT NULL AND order_line_item IS NOT NULL
)
GROUP BY order_number, order_line_item
HAVING copies > 1
