-- uses: silver/typed_sales
SELECT year(order_date)::INT AS year, sum(order_quantity)::BIGINT AS total_quantity
FROM typed_sales
GROUP BY ALL
