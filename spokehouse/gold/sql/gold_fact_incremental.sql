-- uses: gold/transactions
SELECT row_number() OVER (
           ORDER BY load_date >= DATE '2024-07-01', load_date >= DATE '2024-10-01',
                    transaction_date NULLS FIRST, product_key NULLS FIRST, order_number NULLS FIRST,
                    customer_key NULLS FIRST, sales_territory_key NULLS FIRST,
                    order_line_item NULLS FIRST, quantity NULLS FIRST, transaction_type,
                    return_quantity NULLS FIRST, stock_date NULLS FIRST
       ) AS sales_fact_id,
       * EXCLUDE (load_date)
FROM transactions
