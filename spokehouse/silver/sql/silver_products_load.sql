-- uses: silver/checked_records
SELECT texts[1]::BIGINT AS product_key, texts[2]::BIGINT AS product_subcategory_key,
       texts[3] AS product_sku, texts[4] AS product_name, texts[5] AS model_name,
       texts[6] AS product_description, texts[7] AS product_color, texts[8] AS product_size,
       texts[9] AS product_style, texts[10]::DECIMAL(18, 4) AS product_cost,
       texts[11]::DECIMAL(18, 4) AS product_price
FROM checked_records
WHERE table_name = 'products' AND reason IS NULL
