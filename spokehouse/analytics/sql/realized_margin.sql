-- uses: gold/transactions, gold/hierarchy
SELECT year(transaction_date)::INT AS year, category_name, subcategory_name,
       sum(transactions.net_quantity)::BIGINT AS net_quantity,
       sum(transactions.net_quantity * product_price) AS net_revenue,
       sum(transactions.net_quantity * product_cost) AS net_cost,
       net_revenue - net_cost AS profit, profit::DOUBLE / nullif(net_revenue, 0) AS margin
FROM transactions JOIN hierarchy USING (product_key)
WHERE transaction_date IS NOT NULL AND transactions.net_quantity IS NOT NULL
  AND product_price IS NOT NULL AND product_cost IS NOT NULL
GROUP BY year, category_name, subcategory_name
