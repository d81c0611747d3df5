-- Validation MAPE per $10 bin below $200, empty bins kept.
WITH b AS (
  SELECT model_name, CAST(floor(price / 10) * 10 AS INTEGER) AS bin_start, count(*) AS n,
         avg(abs(predicted_price - price) / (price + 1e-6)) * 100 AS mape
  FROM listing_scores WHERE price IS NOT NULL AND split = 'val' AND price < 200
  GROUP BY ALL
), g AS (
  SELECT m.model_name, CAST(s.bin_start AS INTEGER) AS bin_start
  FROM (SELECT DISTINCT model_name FROM listing_scores) m CROSS JOIN range(0, 200, 10) s(bin_start)
)
SELECT g.model_name, g.bin_start, CAST(coalesce(b.n, 0) AS BIGINT) AS n, b.mape
FROM g LEFT JOIN b ON b.model_name = g.model_name AND b.bin_start = g.bin_start
