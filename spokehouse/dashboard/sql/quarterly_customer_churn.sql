-- uses: silver/typed_sales
WITH active AS (
    SELECT DISTINCT customer_key, date_trunc('quarter', order_date) AS quarter_start
    FROM typed_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
)
SELECT year(active.quarter_start)::INT AS year, quarter(active.quarter_start)::INT AS quarter,
       count(*) AS buyers, count(*) - count(later.quarter_start) AS churned,
       churned / buyers AS churn_rate
FROM active
LEFT JOIN active AS later ON later.customer_key = active.customer_key
                         AND later.quarter_start = active.quarter_start + INTERVAL 3 MONTHS
WHERE active.quarter_start < (SELECT max(quarter_start) FROM active)
GROUP BY active.quarter_start
