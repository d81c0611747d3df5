-- Area polygons with count, mean predicted price and centroid of the matching listings.
WITH m AS (
  SELECT neighbourhood_cleansed, count(*) AS n, avg(predicted_price) AS avg_price,
         avg(latitude) AS clat, avg(longitude) AS clon
  FROM listing_scores
  WHERE model_name = 'additive_axes' AND month = 7
    AND predicted_price BETWEEN 60 AND 400 AND accommodates BETWEEN 1 AND 6 AND bedrooms BETWEEN 0 AND 3
    AND room_type IN ('Entire home/apt', 'Private room') AND neighbourhood_cleansed IS NOT NULL
  GROUP BY neighbourhood_cleansed
), a AS (
  SELECT city, coalesce(f.properties.neighbourhood, f.properties.AREA_NAME) AS area_name
  FROM (SELECT city, unnest(features) AS f FROM neighbourhood_areas)
)
SELECT a.city, a.area_name, CAST(coalesce(m.n, 0) AS BIGINT) AS n_listings,
       coalesce('$' || format('{:,.2f}', m.avg_price), 'N/A') AS avg_price_text,
       m.clat AS centroid_lat, m.clon AS centroid_lon
FROM a LEFT JOIN m ON m.neighbourhood_cleansed = a.area_name
