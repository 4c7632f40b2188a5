-- uses: silver/typed_sales
SELECT CASE grouping(country, year, quarter)
           WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'total' END AS grain,
       country, year, quarter, count(*) AS line_count, count(DISTINCT customer_key) AS customers
FROM (SELECT *, year(order_date) AS year, quarter(order_date) AS quarter FROM typed_sales)
LEFT JOIN territories ON territory_key = sales_territory_key
WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
GROUP BY ROLLUP (country, year, quarter)
HAVING line_count > 0
