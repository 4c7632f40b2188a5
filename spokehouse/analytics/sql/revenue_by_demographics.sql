WITH accounts AS (
    SELECT *, regexp_replace(annual_income, '[$, ]', '', 'g') AS digits FROM customer_accounts
),
traits AS (
    SELECT customer_key,
           unnest(['gender', 'marital_status', 'education_level', 'occupation', 'home_owner',
                   'income_band']) AS attribute,
           unnest([gender, marital_status, education_level, occupation, home_owner,
                   CASE WHEN regexp_full_match(digits, '\d{1,9}')
                        THEN (digits::BIGINT // 25000 * 25000)::VARCHAR END]) AS attribute_value
    FROM accounts
)
SELECT attribute, attribute_value, count(DISTINCT traits.customer_key) AS customers,
       count(DISTINCT order_lines.customer_key) AS buyers,
       coalesce(sum(order_quantity::BIGINT * product_price), 0) AS revenue
FROM traits
LEFT JOIN order_lines USING (customer_key)
LEFT JOIN products USING (product_key)
GROUP BY ALL
