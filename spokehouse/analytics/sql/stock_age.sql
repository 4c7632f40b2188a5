-- uses: silver/typed_sales
SELECT product_subcategory_key, count(*) AS line_count,
       count(*) FILTER (age < 0) AS backordered_lines, avg(age) AS mean_days,
       list(age ORDER BY age)[(count(*) * 5 + 9) // 10] AS median_days,
       list(age ORDER BY age)[(count(*) * 9 + 9) // 10] AS p90_days
FROM (SELECT product_key, (order_date - stock_date)::INT AS age FROM typed_sales)
JOIN products USING (product_key)
WHERE age IS NOT NULL
GROUP BY product_subcategory_key
