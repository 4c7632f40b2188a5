-- uses: silver/typed_sales, silver/typed_returns
SELECT order_date AS transaction_date, order_number, product_key, customer_key,
       territory_key AS sales_territory_key, order_line_item, order_quantity AS quantity,
       'Purchase' AS transaction_type, NULL::DATE AS return_date, 0 AS return_quantity, stock_date,
       order_quantity::BIGINT AS net_quantity, load_date
FROM typed_sales
UNION ALL BY NAME
SELECT return_date AS transaction_date, product_key, territory_key AS sales_territory_key,
       0 AS quantity, 'Return' AS transaction_type, return_date, return_quantity,
       -(return_quantity::BIGINT) AS net_quantity, load_date
FROM typed_returns
