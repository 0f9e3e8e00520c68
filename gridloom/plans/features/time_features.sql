-- The calendar features of every reading.
SELECT reading_id, period,
       hour(period)::INT AS hour, (isodow(period) - 1)::INT AS day_of_week, day(period)::INT AS day_of_month,
       month(period)::INT AS month, quarter(period)::INT AS quarter, year(period)::INT AS year,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       (day_of_week >= 5)::INT AS is_weekend,
       (hour BETWEEN 8 AND 17)::INT AS is_business_hour, (hour BETWEEN 16 AND 20)::INT AS is_peak_hour,
       ['winter', 'spring', 'summer', 'fall'][month % 12 // 3 + 1] AS season
FROM fuel_readings
