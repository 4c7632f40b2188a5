-- uses: reports/subcategory_revenue
SELECT subcategory_name,
       total_transactions / sum(total_transactions) OVER () AS transaction_share,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM subcategory_revenue
