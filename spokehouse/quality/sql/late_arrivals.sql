-- uses: gold/transactions
SELECT transaction_type, date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS row_count, count(*) FILTER (delay > 7) AS late_rows,
       coalesce(sum(quantity + return_quantity) FILTER (delay > 7), 0)::BIGINT AS late_units,
       avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM (SELECT *, load_date - transaction_date AS delay FROM transactions)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
