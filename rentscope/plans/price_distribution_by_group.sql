-- Price-bin counts grouped by month, bedrooms, beds and guests.
WITH rows AS (
  SELECT TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price,
         CAST(month(try_strptime(last_scraped, '%Y-%m-%d')) AS INTEGER) AS month,
         bedrooms, beds, accommodates
  FROM listing_snapshots
), binned AS (
  SELECT CAST(floor(price / 50) * 50 AS INTEGER) AS price_bin, month, bedrooms, beds, accommodates
  FROM rows WHERE price < 1000
), long AS (
  SELECT 'month' AS group_by, CAST(month AS VARCHAR) AS group_value, price_bin FROM binned
  UNION ALL SELECT 'bedrooms', CAST(bedrooms AS VARCHAR), price_bin FROM binned
  UNION ALL SELECT 'beds', CAST(beds AS VARCHAR), price_bin FROM binned
  UNION ALL SELECT 'accommodates', CAST(accommodates AS VARCHAR), price_bin FROM binned
)
SELECT group_by, group_value, price_bin, CAST(count(*) AS BIGINT) AS n
FROM long WHERE group_value IS NOT NULL GROUP BY group_by, group_value, price_bin
