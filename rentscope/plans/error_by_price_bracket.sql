-- Validation error per model and left-closed price bracket.
WITH r AS (
  SELECT model_name, price, predicted_price,
         CASE WHEN price >= 0 AND price < 75 THEN '0-75' WHEN price >= 75 AND price < 150 THEN '75-150'
              WHEN price >= 150 AND price < 250 THEN '150-250' WHEN price >= 250 AND price < 400 THEN '250-400'
              WHEN price >= 400 THEN '400+' END AS bracket
  FROM listing_scores WHERE price IS NOT NULL AND split = 'val'
)
SELECT model_name, bracket, CAST(count(*) AS BIGINT) AS n, avg(abs(predicted_price - price)) AS mae,
       avg(abs(predicted_price - price) / (price + 1e-6)) * 100 AS mape
FROM r WHERE bracket IS NOT NULL GROUP BY model_name, bracket
