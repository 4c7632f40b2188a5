-- uses: silver/typed_sales
-- The 13 weeks from the cutoff, beside the mean of the 13 weeks before it.
WITH lines AS (
    SELECT product_subcategory_key, order_date, order_quantity
    FROM typed_sales JOIN products USING (product_key)
    WHERE product_subcategory_key IS NOT NULL
),
weeks AS (
    SELECT product_subcategory_key, DATE '2024-07-01' + 7 * unnest(range(13))::INT AS week_start,
           coalesce(sum(order_quantity) FILTER (order_date >= DATE '2024-07-01' - 91), 0) / 13
               AS recent_mean
    FROM lines
    WHERE order_date < DATE '2024-07-01'
    GROUP BY product_subcategory_key
)
SELECT weeks.product_subcategory_key, week_start,
       coalesce(sum(order_quantity), 0)::BIGINT AS actual_units, recent_mean
FROM weeks
LEFT JOIN lines ON lines.product_subcategory_key = weeks.product_subcategory_key
               AND order_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
