-- Sets grow by one higher key at a time, and only while they stay frequent.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_number, product_subcategory_key AS member
    FROM order_lines JOIN products USING (product_key)
    WHERE order_number IS NOT NULL AND product_subcategory_key IS NOT NULL
),
everything AS (SELECT count(DISTINCT order_number) AS all_baskets FROM members),
holdings AS (
    SELECT DISTINCT order_number, []::BIGINT[] AS subcategories FROM members
    UNION ALL
    SELECT order_number, list_append(subcategories, member)
    FROM holdings JOIN members USING (order_number)
    WHERE len(subcategories) = 0 OR member > subcategories[-1]
    QUALIFY count(*) OVER (PARTITION BY subcategories, member)
            >= (SELECT greatest(10, (all_baskets + 999) // 1000) FROM everything)
)
SELECT array_to_string(subcategories, ',') AS subcategory_keys, len(subcategories)::INT AS set_size,
       count(*) AS baskets, count(*) / (SELECT all_baskets FROM everything) AS support
FROM holdings
WHERE len(subcategories) > 0
GROUP BY subcategories
