-- uses: dashboard/kpi_summary, dashboard/customer_churn, dashboard/product_drilldown
-- uses: dashboard/quarterly_sales_by_country, dashboard/yoy_growth, dashboard/qoq_growth
-- uses: dashboard/ytd_revenue, dashboard/subcategory_weights
SELECT report, grain, year, period_no, order_date, country, category_name, subcategory_name,
       product_key, measure, value::DOUBLE AS value
FROM (
    SELECT 'kpi_summary' AS report, *
    FROM kpi_summary UNPIVOT INCLUDE NULLS (value FOR measure IN (*))
    UNION ALL BY NAME
    SELECT 'customer_churn' AS report, *
    FROM customer_churn UNPIVOT INCLUDE NULLS (value FOR measure IN (buyers, churned, churn_rate))
    UNION ALL BY NAME
    SELECT 'product_drilldown' AS report, drill_level AS grain, *
    FROM product_drilldown UNPIVOT INCLUDE NULLS (
        value FOR measure IN (units_bought, units_returned, gross_revenue, net_revenue))
    UNION ALL BY NAME
    SELECT 'quarterly_sales_by_country' AS report, quarter AS period_no, *
    FROM quarterly_sales_by_country UNPIVOT INCLUDE NULLS (
        value FOR measure IN (gross_revenue, net_revenue))
    UNION ALL BY NAME
    SELECT 'yoy_growth' AS report, *
    FROM yoy_growth UNPIVOT INCLUDE NULLS (value FOR measure IN (revenue, previous_revenue, growth))
    UNION ALL BY NAME
    SELECT 'qoq_growth' AS report, quarter AS period_no, *
    FROM qoq_growth UNPIVOT INCLUDE NULLS (value FOR measure IN (revenue, previous_revenue, growth))
    UNION ALL BY NAME
    SELECT 'ytd_revenue' AS report, *
    FROM ytd_revenue UNPIVOT INCLUDE NULLS (value FOR measure IN (revenue, ytd_revenue))
    UNION ALL BY NAME
    SELECT 'subcategory_weights' AS report, *
    FROM subcategory_weights UNPIVOT INCLUDE NULLS (
        value FOR measure IN (transaction_share, revenue_share))
)
