-- Validation MAPE and RMSE per model, ranked by MAPE.
WITH m AS (
  SELECT model_name, CAST(count(*) AS BIGINT) AS n,
         avg(abs(predicted_price - price) / (price + 1e-6)) * 100 AS mape,
         sqrt(avg(pow(ln(1 + predicted_price) - ln(1 + price), 2))) AS rmse
  FROM listing_scores WHERE price IS NOT NULL AND split = 'val' GROUP BY model_name
)
SELECT model_name, n, mape, rmse, CAST(row_number() OVER (ORDER BY mape, model_name) AS INTEGER) AS rank FROM m
