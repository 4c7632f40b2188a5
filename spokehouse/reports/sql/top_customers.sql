-- uses: gold/enriched_sales
SELECT customer_key, fullname, count(order_number) AS total_transactions,
       round(round(sum(line_revenue), 2))::DECIMAL(38, 0) AS revenue
FROM enriched_sales
GROUP BY ALL
ORDER BY total_transactions DESC, customer_key NULLS FIRST
LIMIT 10
