-- Calendar parts and epoch seconds of each distinct review date.
WITH r AS (
  SELECT DISTINCT id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM guest_reviews
  WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
)
SELECT id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS week,
       day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end,
       day(d) = 1 AND month(d) IN (1, 4, 7, 10) AS is_quarter_start,
       d = last_day(d) AND month(d) IN (3, 6, 9, 12) AS is_quarter_end,
       day(d) = 1 AND month(d) = 1 AS is_year_start, day(d) = 31 AND month(d) = 12 AS is_year_end,
       CAST(epoch(CAST(d AS TIMESTAMP)) AS BIGINT) AS elapsed
FROM r
