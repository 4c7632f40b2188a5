-- uses: gold/gold_sales_fact
SELECT year(transaction_date)::INT AS year, count(*) AS fact_rows,
       coalesce(sum(net_quantity), 0)::BIGINT AS net_quantity,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       min(sales_fact_id) AS first_id, max(sales_fact_id) AS last_id
FROM gold_sales_fact
GROUP BY ALL
