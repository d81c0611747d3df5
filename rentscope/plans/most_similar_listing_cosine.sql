-- For every listing, the most cosine-similar other listing (brute force).
WITH v AS (
  SELECT listing_id,
         list_concat(CAST(h_location AS DOUBLE[]), CAST(h_size_capacity AS DOUBLE[]), CAST(h_quality AS DOUBLE[]),
                     CAST(h_amenities AS DOUBLE[]), CAST(h_description AS DOUBLE[]), CAST(h_seasonality AS DOUBLE[])) AS vec
  FROM listing_vectors WHERE model_name = 'additive_axes'
), n AS (SELECT listing_id, vec, sqrt(list_dot_product(vec, vec)) AS nrm FROM v),
s AS (
  SELECT a.listing_id, b.listing_id AS similar_id, list_dot_product(a.vec, b.vec) / (a.nrm * b.nrm) AS similarity
  FROM n a JOIN n b ON a.listing_id <> b.listing_id WHERE a.nrm > 0 AND b.nrm > 0
)
SELECT listing_id, similar_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY similarity DESC, similar_id) AS rn FROM s) WHERE rn = 1
