-- uses: dashboard/valued_lines
SELECT order_date, sum(line_value) AS revenue,
       sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS ytd_revenue
FROM valued_lines
GROUP BY order_date
