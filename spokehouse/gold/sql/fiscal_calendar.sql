-- uses: silver/silver_calendar
SELECT calendar_date, quarter(calendar_date)::INT AS fiscal_quarter,
       concat('Q', quarter(calendar_date), '-', year) AS fiscal_period
FROM silver_calendar
