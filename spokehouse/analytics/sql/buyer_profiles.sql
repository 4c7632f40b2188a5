-- uses: dashboard/valued_lines
SELECT customer_key, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
       count(DISTINCT order_number) AS orders, sum(line_value) AS revenue
FROM valued_lines
WHERE customer_key IS NOT NULL
GROUP BY customer_key
