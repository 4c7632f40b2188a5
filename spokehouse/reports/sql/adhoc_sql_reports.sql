-- uses: reports/category_revenue, reports/base_product_profit, reports/top_selling_products
-- uses: reports/top_returned_products, reports/top_customers
SELECT report,
       (row_number() OVER (
           PARTITION BY report
           ORDER BY measure DESC NULLS LAST, ranked_key NULLS FIRST, label NULLS FIRST
       ))::INT AS position,
       label, measure
FROM (
    SELECT 'category_revenue', category_name, revenue::DECIMAL(38, 2), NULL FROM category_revenue
    UNION ALL
    SELECT 'base_product_profit', base_product, total_profit, NULL FROM base_product_profit
    UNION ALL
    SELECT 'top_selling_products', base_product, total_sales, product_key FROM top_selling_products
    UNION ALL
    SELECT 'top_returned_products', base_product, total_returns, NULL FROM top_returned_products
    UNION ALL
    SELECT 'top_customers', fullname, total_transactions, customer_key FROM top_customers
) AS reports(report, label, measure, ranked_key)
