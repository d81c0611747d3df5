-- Continuous or categorical per scored-table column by type and cardinality.
WITH c AS (
  SELECT 'month' AS "column", 'int' AS t, count(DISTINCT month) AS n FROM listing_scores UNION ALL
  SELECT 'model_name', 'text', count(DISTINCT model_name) FROM listing_scores UNION ALL
  SELECT 'split', 'text', count(DISTINCT split) FROM listing_scores UNION ALL
  SELECT 'name', 'text', count(DISTINCT name) FROM listing_scores UNION ALL
  SELECT 'neighbourhood_cleansed', 'text', count(DISTINCT neighbourhood_cleansed) FROM listing_scores UNION ALL
  SELECT 'latitude', 'float', count(DISTINCT latitude) FROM listing_scores UNION ALL
  SELECT 'longitude', 'float', count(DISTINCT longitude) FROM listing_scores UNION ALL
  SELECT 'property_type', 'text', count(DISTINCT property_type) FROM listing_scores UNION ALL
  SELECT 'room_type', 'text', count(DISTINCT room_type) FROM listing_scores UNION ALL
  SELECT 'accommodates', 'int', count(DISTINCT accommodates) FROM listing_scores UNION ALL
  SELECT 'bedrooms', 'int', count(DISTINCT bedrooms) FROM listing_scores UNION ALL
  SELECT 'beds', 'int', count(DISTINCT beds) FROM listing_scores UNION ALL
  SELECT 'bathrooms', 'float', count(DISTINCT bathrooms) FROM listing_scores UNION ALL
  SELECT 'host_is_superhost', 'int', count(DISTINCT host_is_superhost) FROM listing_scores UNION ALL
  SELECT 'review_scores_rating', 'float', count(DISTINCT review_scores_rating) FROM listing_scores UNION ALL
  SELECT 'total_reviews', 'int', count(DISTINCT total_reviews) FROM listing_scores UNION ALL
  SELECT 'predicted_price', 'float', count(DISTINCT predicted_price) FROM listing_scores UNION ALL
  SELECT 'p_base_log', 'float', count(DISTINCT p_base_log) FROM listing_scores UNION ALL
  SELECT 'p_location', 'float', count(DISTINCT p_location) FROM listing_scores UNION ALL
  SELECT 'p_size_capacity', 'float', count(DISTINCT p_size_capacity) FROM listing_scores UNION ALL
  SELECT 'p_quality', 'float', count(DISTINCT p_quality) FROM listing_scores UNION ALL
  SELECT 'p_amenities', 'float', count(DISTINCT p_amenities) FROM listing_scores UNION ALL
  SELECT 'p_description', 'float', count(DISTINCT p_description) FROM listing_scores UNION ALL
  SELECT 'p_seasonality', 'float', count(DISTINCT p_seasonality) FROM listing_scores
)
SELECT "column", CAST(n AS BIGINT) AS n_distinct,
       CASE WHEN t = 'float' OR (t = 'int' AND n > 20) THEN 'continuous' ELSE 'categorical' END AS kind
FROM c
