-- uses: silver/typed_sales, gold/gold_customers_dim
SELECT typed_sales.* EXCLUDE (feed_folder, load_date), fullname, product_name, product_price,
       (order_quantity::BIGINT * product_price)::DECIMAL(38, 4) AS line_revenue
FROM typed_sales
LEFT JOIN gold_customers_dim USING (customer_key)
LEFT JOIN products USING (product_key)
