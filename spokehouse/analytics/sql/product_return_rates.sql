-- uses: gold/transactions
SELECT product_key, product_name, count(*) FILTER (transaction_type = 'Purchase') AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units_bought,
       coalesce(sum(return_quantity), 0)::BIGINT AS units_returned,
       units_bought - units_returned AS net_quantity,
       units_returned / nullif(units_bought, 0) AS return_rate
FROM products LEFT JOIN transactions USING (product_key)
GROUP BY product_key, product_name
