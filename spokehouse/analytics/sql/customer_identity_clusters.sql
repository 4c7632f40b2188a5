-- uses: gold/gold_customers_dim
WITH RECURSIVE accounts AS (
    SELECT *, translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz') AS email
    FROM gold_customers_dim
),
links AS (
    SELECT one.customer_key AS one_key, other.customer_key AS other_key
    FROM accounts AS one JOIN accounts AS other USING (email)
    WHERE contains(email, '@')
    UNION
    SELECT one.customer_key, other.customer_key
    FROM accounts AS one JOIN accounts AS other USING (first_name, last_name, birth_date)
    WHERE first_name <> '' AND last_name <> ''
),
reachable AS (
    SELECT customer_key, customer_key AS reached FROM accounts
    UNION
    SELECT customer_key, other_key FROM reachable JOIN links ON reached = one_key
)
SELECT customer_key, min(reached) AS cluster_key, count(*) AS cluster_size
FROM reachable
GROUP BY customer_key
