SELECT count(*) AS total_customers FROM customer_accounts
