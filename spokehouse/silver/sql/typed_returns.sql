SELECT * REPLACE (
    CASE WHEN regexp_full_match(return_date, '\d\d?/\d\d?/\d{4}') AND return_date NOT LIKE '%/0000'
         THEN try_strptime(return_date, '%m/%d/%Y')::DATE END AS return_date
)
FROM product_returns
