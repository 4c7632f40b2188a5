-- uses: dashboard/valued_lines
WITH periods AS (
    SELECT grain, year(order_date)::INT AS year, period_no::INT AS period_no,
           sum(line_value) AS revenue
    FROM (
        SELECT *, unnest(['year', 'quarter', 'month']) AS grain,
               unnest([1, quarter(order_date), month(order_date)]) AS period_no
        FROM valued_lines
    )
    GROUP BY ALL
)
SELECT this.*, earlier.revenue AS previous_revenue,
       (this.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) AS growth
FROM periods AS this
LEFT JOIN periods AS earlier
    ON earlier.grain = this.grain AND earlier.period_no = this.period_no
   AND earlier.year + 1 = this.year
