-- Pearson correlation of every ordered pair of numeric attributes, pairwise-complete rows.
WITH base AS MATERIALIZED (
  SELECT row_number() OVER () AS rid,
         TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price,
         CAST(accommodates AS DOUBLE) AS accommodates, bedrooms, beds, bathrooms,
         CAST(minimum_nights AS DOUBLE) AS minimum_nights,
         CAST(number_of_reviews_ltm AS DOUBLE) AS number_of_reviews_ltm, review_scores_rating
  FROM listing_snapshots
), long AS (
  UNPIVOT base ON price, accommodates, bedrooms, beds, bathrooms, minimum_nights,
                 number_of_reviews_ltm, review_scores_rating INTO NAME col VALUE v
), names AS (
  SELECT unnest(['price', 'accommodates', 'bedrooms', 'beds', 'bathrooms', 'minimum_nights',
                 'number_of_reviews_ltm', 'review_scores_rating']) AS col
), pairs AS (
  SELECT x.col AS a, y.col AS b, corr(x.v, y.v) AS r
  FROM long x JOIN long y ON x.rid = y.rid GROUP BY x.col, y.col
)
SELECT na.col AS a, nb.col AS b, CASE WHEN isnan(p.r) THEN NULL ELSE p.r END AS corr
FROM names na CROSS JOIN names nb LEFT JOIN pairs p ON p.a = na.col AND p.b = nb.col
