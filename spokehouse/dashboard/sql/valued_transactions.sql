-- uses: gold/transactions
SELECT transactions.*,
       coalesce(quantity::BIGINT * product_price, 0) AS bought_value,
       coalesce(return_quantity::BIGINT * product_price, 0) AS returned_value
FROM transactions LEFT JOIN products USING (product_key)
