-- uses: silver/silver_calendar
SELECT calendar_date, (dayofweek(calendar_date) + 1)::INT AS day_of_week_number,
       dayname(calendar_date) AS day_of_week_name, month, monthname(calendar_date) AS month_name,
       year
FROM silver_calendar
