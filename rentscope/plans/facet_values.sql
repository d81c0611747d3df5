-- Sorted distinct values of the explorer's pick lists.
WITH long AS (
  SELECT DISTINCT 'neighbourhood_cleansed' AS facet, neighbourhood_cleansed AS value FROM listing_scores
  UNION SELECT DISTINCT 'room_type', room_type FROM listing_scores
  UNION SELECT DISTINCT 'property_type', property_type FROM listing_scores
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM long WHERE value IS NOT NULL
