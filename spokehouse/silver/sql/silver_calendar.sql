SELECT calendar_date, month(calendar_date)::INT AS month, year(calendar_date)::INT AS year
FROM (
    SELECT CASE WHEN regexp_full_match(calendar_date, '\d\d?/\d\d?/\d{4}')
                 AND calendar_date NOT LIKE '%/0000'
                THEN try_strptime(calendar_date, '%m/%d/%Y')::DATE END AS calendar_date
    FROM calendar_days
)
