-- uses: dashboard/valued_transactions
SELECT country, year(transaction_date)::INT AS year, quarter(transaction_date)::INT AS quarter,
       sum(bought_value) AS gross_revenue, sum(bought_value - returned_value) AS net_revenue
FROM valued_transactions LEFT JOIN territories USING (sales_territory_key)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
