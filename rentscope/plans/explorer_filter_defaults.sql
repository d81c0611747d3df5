-- Slider defaults of the explorer over the additive model's rows.
WITH r AS (SELECT * FROM listing_scores WHERE model_name = 'additive_axes'),
top AS (
  SELECT neighbourhood_cleansed FROM r WHERE neighbourhood_cleansed IS NOT NULL
  GROUP BY neighbourhood_cleansed ORDER BY count(*) DESC, neighbourhood_cleansed COLLATE "C" LIMIT 1
)
SELECT CAST(trunc(quantile_cont(predicted_price, 0.25)) AS INTEGER) AS price_q25,
       CAST(trunc(quantile_cont(predicted_price, 0.5)) AS INTEGER) AS price_q50,
       min(predicted_price) AS min_price, max(predicted_price) AS max_price,
       min(accommodates) AS min_accommodates, max(accommodates) AS max_accommodates,
       min(bedrooms) AS min_bedrooms, max(bedrooms) AS max_bedrooms,
       (SELECT neighbourhood_cleansed FROM top) AS top_neighbourhood
FROM r
