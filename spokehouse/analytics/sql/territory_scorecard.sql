-- uses: dashboard/valued_transactions
SELECT *,
       gross_revenue::DOUBLE / nullif(sum(gross_revenue) OVER (PARTITION BY continent), 0)
           AS continent_share
FROM (
    SELECT territories.*, count(DISTINCT order_number) AS orders,
           count(DISTINCT customer_key) AS buyers, coalesce(sum(bought_value), 0) AS gross_revenue,
           coalesce(sum(bought_value - returned_value), 0) AS net_revenue,
           coalesce(sum(return_quantity), 0) / nullif(sum(quantity), 0) AS return_rate
    FROM territories LEFT JOIN valued_transactions USING (sales_territory_key)
    GROUP BY ALL
)
