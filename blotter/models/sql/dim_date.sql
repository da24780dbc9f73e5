-- The calendar as seen on 2024-09-30.
SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_key,
    day::DATE AS calendar_date,
    year(day)::INTEGER AS year_number,
    strftime(day, 'Y%Y') AS year_name,
    quarter(day)::INTEGER AS quarter_number,
    format('Q{} {}', quarter(day), year(day)) AS quarter_name,
    month(day)::INTEGER AS month_number,
    format('{:9}', monthname(day)) AS month_name,
    strftime(day, '%b') AS month_short_name,
    strftime(day, 'M%m %Y') AS month_year_name,
    weekofyear(day)::INTEGER AS week_of_year,
    dayofweek(day)::INTEGER AS day_of_week_number,
    format('{:9}', dayname(day)) AS day_of_week_name,
    strftime(day, '%a') AS day_of_week_short_name,
    dayofmonth(day)::INTEGER AS day_of_month,
    dayofyear(day)::INTEGER AS day_of_year,
    isodow(day) <= 5 AS is_weekday,
    isodow(day) > 5 AS is_weekend,
    day = DATE '2024-09-30' AS is_current_day,
    year(day) = 2024 AS is_current_year
FROM generate_series(DATE '2010-01-01', DATE '2030-12-30', INTERVAL 1 DAY) AS days (day)
