-- uses: dashboard/valued_transactions
SELECT coalesce(sum(bought_value), 0) AS gross_revenue,
       coalesce(sum(returned_value), 0) AS returned_revenue,
       gross_revenue - returned_revenue AS net_revenue,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units_bought,
       coalesce(sum(return_quantity), 0)::BIGINT AS units_returned,
       units_returned / nullif(units_bought, 0) AS return_rate
FROM valued_transactions
