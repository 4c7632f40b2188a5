-- uses: silver/typed_sales
SELECT * EXCLUDE (feed_folder, load_date) FROM typed_sales WHERE product_key = 397
