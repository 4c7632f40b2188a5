-- uses: dashboard/valued_lines
SELECT country, year,
       (row_number() OVER (PARTITION BY country, year ORDER BY revenue DESC, product_key))::INT
           AS position,
       product_key, product_name, revenue
FROM (
    SELECT country, year(order_date)::INT AS year, product_key, product_name,
           sum(line_value) AS revenue
    FROM valued_lines
    JOIN products USING (product_key)
    LEFT JOIN territories ON territory_key = sales_territory_key
    GROUP BY ALL
)
QUALIFY "position" <= 10
