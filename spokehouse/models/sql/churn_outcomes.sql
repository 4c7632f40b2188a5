-- uses: silver/typed_sales
SELECT customer_key,
       DATE '2024-01-01' - max(order_date) FILTER (order_date < DATE '2024-01-01') AS recency_days,
       NOT bool_or(order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') AS churned
FROM typed_sales
WHERE customer_key IS NOT NULL
GROUP BY customer_key
HAVING recency_days IS NOT NULL
