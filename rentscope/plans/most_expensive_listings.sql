-- The 50 highest parsed prices among distinct snapshot rows.
WITH rows AS (
  SELECT DISTINCT id, scrape_id, city, neighbourhood_cleansed, room_type,
         TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price
  FROM listing_snapshots
)
SELECT CAST(row_number() OVER (ORDER BY price DESC, id, scrape_id) AS INTEGER) AS rank,
       id, scrape_id, city, neighbourhood_cleansed, room_type, price
FROM rows WHERE price IS NOT NULL
ORDER BY price DESC, id, scrape_id
LIMIT 50
