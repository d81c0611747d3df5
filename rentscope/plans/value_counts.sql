-- Frequency tables of the main categorical snapshot columns.
WITH long AS (
  SELECT 'room_type' AS "column", room_type AS value FROM listing_snapshots UNION ALL
  SELECT 'property_type', property_type FROM listing_snapshots UNION ALL
  SELECT 'neighbourhood_cleansed', neighbourhood_cleansed FROM listing_snapshots UNION ALL
  SELECT 'host_is_superhost', host_is_superhost FROM listing_snapshots UNION ALL
  SELECT 'bathrooms_text', bathrooms_text FROM listing_snapshots
), counts AS (
  SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY "column", value
)
SELECT "column", value, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE "C") AS INTEGER) AS position
FROM counts
