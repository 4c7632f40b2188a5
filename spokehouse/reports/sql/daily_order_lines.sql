-- uses: silver/typed_sales
SELECT order_date, count(order_number) AS total_order_quantity FROM typed_sales GROUP BY ALL
