-- uses: dashboard/valued_lines
SELECT year(first_date) AS year, quarter(first_date) AS quarter,
       list(order_value ORDER BY order_value) AS order_values
FROM (
    SELECT min(order_date) AS first_date, sum(line_value) AS order_value
    FROM valued_lines
    WHERE order_number IS NOT NULL
    GROUP BY order_number
)
GROUP BY ALL
