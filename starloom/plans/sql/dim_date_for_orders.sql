WITH days AS (
    SELECT CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS full_date
    FROM (SELECT DISTINCT year(order_date) AS year FROM valid_orders WHERE order_date IS NOT NULL)
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_sk, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, dayname(full_date) AS day_of_week,
       isodow(full_date) >= 6 AS is_weekend
FROM days
