-- uses: dashboard/valued_lines, silver/silver_calendar
WITH chart AS (
    SELECT sales_territory_key,
           unnest((SELECT list_distinct(list(calendar_date)) FROM silver_calendar)) AS calendar_date
    FROM territories
),
daily AS (
    SELECT territory_key, order_date, sum(line_value) AS earned FROM valued_lines GROUP BY ALL
)
SELECT sales_territory_key, calendar_date,
       coalesce(sum(earned) FILTER (order_date = calendar_date), 0) AS revenue,
       coalesce(sum(earned), 0) AS revenue_28d
FROM chart
LEFT JOIN daily ON territory_key = sales_territory_key
               AND order_date BETWEEN calendar_date - 27 AND calendar_date
GROUP BY ALL
