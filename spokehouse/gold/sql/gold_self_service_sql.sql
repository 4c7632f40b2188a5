-- uses: gold/transactions, gold/fiscal_calendar, gold/product_margins
SELECT year(transaction_date)::INT AS year, fiscal_period, category_name, count(*) AS fact_rows,
       coalesce(sum(net_quantity), 0)::BIGINT AS net_quantity,
       avg(margin_multiplier) FILTER (transaction_type = 'Purchase') AS mean_margin_multiplier
FROM transactions
LEFT JOIN (SELECT DISTINCT * FROM fiscal_calendar) ON calendar_date = transaction_date
LEFT JOIN product_margins USING (product_key)
GROUP BY ALL
