-- Ten largest absolute errors and ten most underpriced rows.
WITH r AS (
  SELECT listing_id, month, price, predicted_price FROM listing_scores
  WHERE model_name = 'additive_axes' AND price IS NOT NULL
), a AS (
  SELECT 'misunderstood' AS list, listing_id, month, price, predicted_price, abs(predicted_price - price) AS gap FROM r
  UNION ALL
  SELECT 'underpriced', listing_id, month, price, predicted_price, predicted_price - price FROM r
), ranked AS (
  SELECT list, CAST(row_number() OVER (PARTITION BY list ORDER BY gap DESC, listing_id, month) AS INTEGER) AS rank,
         listing_id, month, price, predicted_price, gap FROM a
)
SELECT * FROM ranked WHERE rank <= 10
