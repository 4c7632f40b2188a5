-- uses: gold/hierarchy
SELECT subcategory_name, count(order_number) AS total_transactions,
       round(round(sum(order_quantity::BIGINT * product_price), 2))::DECIMAL(38, 0) AS revenue,
       (row_number() OVER (ORDER BY revenue DESC NULLS LAST, subcategory_name NULLS FIRST))::INT
           AS position
FROM order_lines JOIN hierarchy USING (product_key)
GROUP BY subcategory_name
HAVING total_transactions > 0
