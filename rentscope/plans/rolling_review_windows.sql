-- Three-month review sums per listing calendar entry, by rows and by calendar months.
WITH counts AS (
  SELECT listing_id, strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m') AS year_month, count(DISTINCT id) AS n
  FROM guest_reviews WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY ALL
), cal AS (
  SELECT id AS listing_id, strftime(try_strptime(last_scraped, '%Y-%m-%d'), '%Y-%m') AS year_month
  FROM listing_snapshots WHERE try_strptime(last_scraped, '%Y-%m-%d') IS NOT NULL
  UNION SELECT listing_id, year_month FROM counts
), c AS (
  SELECT cal.listing_id, cal.year_month, CAST(coalesce(counts.n, 0) AS BIGINT) AS reviews_in_month,
         CAST(substr(cal.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(cal.year_month, 6, 2) AS INTEGER) AS m
  FROM cal LEFT JOIN counts USING (listing_id, year_month)
)
SELECT listing_id, year_month, reviews_in_month,
       CAST(sum(reviews_in_month) OVER (PARTITION BY listing_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_window_sum,
       CAST(sum(reviews_in_month) OVER (PARTITION BY listing_id ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS calendar_window_sum
FROM c
