WITH sold AS (SELECT category_name, order_date AS full_date, sum(qty) AS qty FROM lines GROUP BY ALL),
daily AS (
    SELECT category_name, full_date, isodow(full_date) AS weekday, dayofyear(full_date) AS t, coalesce(qty, 0) AS units
    FROM (SELECT DISTINCT category_name FROM sold WHERE full_date BETWEEN '2026-01-01' AND '2026-11-30')
    JOIN days_of_2026 ON true
    LEFT JOIN sold USING (category_name, full_date)
),
weekdays AS (
    SELECT category_name, weekday, avg(t) AS mean_t, avg(units) AS mean_units,
           sum(regr_sxy(units, t)) OVER category / sum(regr_sxx(units, t)) OVER category AS slope
    FROM daily WHERE month(full_date) < 12 GROUP BY category_name, weekday
    WINDOW category AS (PARTITION BY category_name)
)
SELECT category_name, full_date AS forecast_date, mean_units + slope * (t - mean_t) AS forecast_units,
       CAST(units AS BIGINT) AS actual_units
FROM daily JOIN weekdays USING (category_name, weekday)
WHERE month(full_date) = 12
