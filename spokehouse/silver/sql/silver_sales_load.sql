-- uses: silver/checked_records
SELECT dates[1] AS order_date, dates[2] AS stock_date, texts[3] AS order_number,
       texts[4]::BIGINT AS product_key, texts[5]::BIGINT AS customer_key,
       texts[6]::BIGINT AS territory_key, texts[7]::INT AS order_line_item,
       texts[8]::INT AS order_quantity
FROM checked_records
WHERE table_name = 'sales' AND reason IS NULL
