-- uses: dashboard/valued_transactions, gold/hierarchy
SELECT date_trunc('month', transaction_date)::DATE AS month_start, country, category_name,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units_bought,
       coalesce(sum(return_quantity), 0)::BIGINT AS units_returned,
       sum(bought_value) AS gross_revenue, sum(bought_value - returned_value) AS net_revenue
FROM valued_transactions
LEFT JOIN territories USING (sales_territory_key)
LEFT JOIN hierarchy USING (product_key)
GROUP BY ALL
