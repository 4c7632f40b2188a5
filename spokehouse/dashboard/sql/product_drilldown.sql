-- uses: dashboard/valued_transactions, gold/hierarchy
SELECT CASE grouping(category_name, subcategory_name, product_key)
           WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total'
       END AS drill_level,
       category_name, subcategory_name, product_key,
       coalesce(sum(quantity), 0)::BIGINT AS units_bought,
       coalesce(sum(return_quantity), 0)::BIGINT AS units_returned,
       sum(bought_value) AS gross_revenue, sum(bought_value - returned_value) AS net_revenue
FROM valued_transactions JOIN hierarchy USING (product_key)
GROUP BY ROLLUP (category_name, subcategory_name, product_key)
HAVING count(*) > 0
