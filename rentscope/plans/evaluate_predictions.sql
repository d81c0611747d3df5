-- RMSE of log price, MAPE and MAE per model and split over observed rows.
SELECT model_name, split, CAST(count(*) AS BIGINT) AS n,
       sqrt(avg(pow(ln(1 + predicted_price) - ln(1 + price), 2))) AS rmse,
       avg(abs(predicted_price - price) / (price + 1e-6)) * 100 AS mape,
       avg(abs(predicted_price - price)) AS mae
FROM listing_scores WHERE price IS NOT NULL GROUP BY model_name, split
