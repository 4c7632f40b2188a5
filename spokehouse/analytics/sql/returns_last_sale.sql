-- uses: silver/typed_sales, silver/typed_returns
SELECT *, (return_date - last_sale_date)::INT AS days_since_sale
FROM (
    SELECT * EXCLUDE (load_date),
           (SELECT max(order_date) FROM typed_sales
            WHERE product_key = returned.product_key AND territory_key = returned.territory_key
              AND order_quantity > 0 AND order_date <= return_date) AS last_sale_date
    FROM typed_returns AS returned
)
