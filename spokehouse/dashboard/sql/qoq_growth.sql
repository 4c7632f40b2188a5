-- uses: dashboard/valued_lines
WITH quarters AS (
    SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
           sum(line_value) AS revenue
    FROM valued_lines
    GROUP BY ALL
)
SELECT this.*, earlier.revenue AS previous_revenue,
       (this.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) AS growth
FROM quarters AS this
LEFT JOIN quarters AS earlier
    ON earlier.year * 4 + earlier.quarter + 1 = this.year * 4 + this.quarter
