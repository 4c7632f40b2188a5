-- uses: silver/typed_sales
WITH lines AS (
    SELECT customer_key, date_trunc('month', order_date)::DATE AS month_start
    FROM typed_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
members AS (
    SELECT customer_key, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM lines
    GROUP BY customer_key
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention
FROM lines JOIN members USING (customer_key)
GROUP BY cohort_month, months_since, cohort_size
