-- uses: silver/typed_sales
SELECT * EXCLUDE (feed_folder)
FROM typed_sales
QUALIFY order_number IS NULL OR order_line_item IS NULL OR row_number() OVER (
    PARTITION BY order_number, order_line_item
    ORDER BY load_date DESC, order_quantity DESC NULLS LAST, order_date DESC NULLS LAST,
             stock_date DESC NULLS LAST, product_key DESC NULLS LAST, customer_key DESC NULLS LAST,
             territory_key DESC NULLS LAST
) = 1
