-- Five-number summary of parsed price by room type.
WITH priced AS (
  SELECT room_type, TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price
  FROM listing_snapshots
)
SELECT room_type, CAST(count(*) AS BIGINT) AS n, min(price) AS min,
       quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, max(price) AS max
FROM priced WHERE price IS NOT NULL GROUP BY room_type
