-- uses: gold/gold_sales_fact, gold/gold_products_dim, gold/gold_customers_dim
-- uses: gold/gold_territories_dim, gold/gold_calendar_dim
SELECT table_name, row_count, len(filled)::INT AS column_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT 'extsales_fact', (SELECT count(*) FROM gold_sales_fact), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_sales_fact)
    UNION ALL
    SELECT 'extproducts_dim', (SELECT count(*) FROM gold_products_dim), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_products_dim)
    UNION ALL
    SELECT 'extcustomers_dim', (SELECT count(*) FROM gold_customers_dim), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_customers_dim)
    UNION ALL
    SELECT 'extterritories_dim', (SELECT count(*) FROM territories), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_territories_dim)
    UNION ALL
    SELECT 'extcalendar_dim', (SELECT count(*) FROM gold_calendar_dim), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_calendar_dim)
) AS shapes(table_name, row_count, filled)
