WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets
    FROM (SELECT DISTINCT order_number, product_key FROM order_lines)
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_number) FROM members) / (a.baskets * b.baskets)
           AS lift
FROM members AS a JOIN members AS b USING (order_number)
WHERE a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.baskets, b.baskets
HAVING count(*) >= 3
