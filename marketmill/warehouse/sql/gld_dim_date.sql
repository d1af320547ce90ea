SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS order_date,
    year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
    rpad(monthname(d), 9, ' ') AS month_name, week(d)::INTEGER AS week, rpad(dayname(d), 9, ' ') AS day_name,
    isodow(d)::INTEGER AS day_of_week, isodow(d) > 5 AS is_weekend,
    year(d) || '-' || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month
FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) days (d)
