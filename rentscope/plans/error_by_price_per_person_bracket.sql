-- Validation error per model and left-closed bracket of price per person, empty brackets included.
WITH r AS (
  SELECT model_name, price / accommodates AS actual, abs(predicted_price - price) / accommodates AS abs_err
  FROM listing_scores WHERE split = 'val' AND price > 0 AND accommodates > 0
), b(bracket, lo, hi) AS (
  VALUES ('0-25', 0, 25), ('25-50', 25, 50), ('50-75', 50, 75), ('75-100', 75, 100), ('100-150', 100, 150),
         ('150+', 150, 1e308)
)
SELECT m.model_name, b.bracket, CAST(count(r.actual) AS BIGINT) AS n, avg(r.abs_err) AS mae,
       avg(r.abs_err / r.actual) * 100 AS mape
FROM (SELECT DISTINCT model_name FROM r) m CROSS JOIN b
LEFT JOIN r ON r.model_name = m.model_name AND r.actual >= b.lo AND r.actual < b.hi
GROUP BY m.model_name, b.bracket
