-- uses: silver/typed_sales
WITH repricings AS (
    SELECT product_key, load_date AS since, product_price AS new_price
    FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_key, load_date ORDER BY update_id DESC) = 1
),
priced AS (
    SELECT order_date, order_quantity, product_price,
           CASE WHEN since IS NULL THEN product_price ELSE new_price END AS historic_price
    FROM (FROM typed_sales LEFT JOIN products USING (product_key) WHERE order_date NOT NULL) AS line
    ASOF LEFT JOIN repricings ON line.product_key = repricings.product_key AND order_date >= since
)
SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
       count(*) FILTER (product_price IS DISTINCT FROM historic_price) AS repriced_lines,
       coalesce(sum(order_quantity::BIGINT * product_price), 0) AS list_revenue,
       coalesce(sum(order_quantity::BIGINT * historic_price), 0) AS historic_revenue
FROM priced
GROUP BY ALL
