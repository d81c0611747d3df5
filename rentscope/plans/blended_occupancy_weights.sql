-- Occupancy of each listing-month with a priced snapshot: by reviews, by the calendar, and blended 6 to 3.
WITH months AS (
  SELECT DISTINCT id AS listing_id, strftime(try_strptime(last_scraped, '%Y-%m-%d'), '%Y-%m') AS year_month
  FROM listing_snapshots
  WHERE TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) > 0
    AND try_strptime(last_scraped, '%Y-%m-%d') IS NOT NULL
), counts AS (
  SELECT listing_id, strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m') AS year_month, count(DISTINCT id) AS n
  FROM guest_reviews WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY ALL
), entries AS (
  SELECT listing_id, year_month, coalesce(n, 0) AS n
  FROM (SELECT * FROM months UNION SELECT listing_id, year_month FROM counts)
  LEFT JOIN counts USING (listing_id, year_month)
), by_reviews AS (
  SELECT listing_id, year_month, least(1, sum(n) OVER (PARTITION BY listing_id ORDER BY year_month
         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 0.5 * 3 / 90) AS review_occupancy
  FROM entries
), nights AS (
  SELECT listing_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS night, available FROM listing_calendar
  WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id, night ORDER BY scrape_id DESC) = 1
), by_calendar AS (
  SELECT listing_id, strftime(night, '%Y-%m') AS year_month,
         avg(CASE available WHEN 'f' THEN 1.0 WHEN 't' THEN 0.0 END) AS calendar_occupancy
  FROM nights GROUP BY ALL
)
SELECT listing_id, year_month, CAST(review_occupancy AS DOUBLE) AS review_occupancy, calendar_occupancy,
       CAST(coalesce((0.6 * review_occupancy + 0.3 * calendar_occupancy) / 0.9, review_occupancy) AS DOUBLE) AS occupancy
FROM months JOIN by_reviews USING (listing_id, year_month) LEFT JOIN by_calendar USING (listing_id, year_month)
