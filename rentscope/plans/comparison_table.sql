-- Query listing then its five comparables, with price and per-axis percentage impacts.
WITH cat AS (
  SELECT s.listing_id, s.split, s.latitude, s.longitude, s.p_size_capacity, s.p_quality, s.p_amenities,
         s.p_description, s.p_seasonality,
         CAST(v.h_size_capacity AS DOUBLE[]) AS h_size_capacity, CAST(v.h_quality AS DOUBLE[]) AS h_quality,
         CAST(v.h_amenities AS DOUBLE[]) AS h_amenities, CAST(v.h_description AS DOUBLE[]) AS h_description,
         CAST(v.h_seasonality AS DOUBLE[]) AS h_seasonality
  FROM listing_scores s JOIN listing_vectors v ON v.listing_id = s.listing_id AND v.model_name = s.model_name
  WHERE s.model_name = 'additive_axes' AND s.month = 7
), q AS (
  SELECT *, abs(p_size_capacity) + abs(p_quality) + abs(p_amenities) + abs(p_description) + abs(p_seasonality) AS s
  FROM cat WHERE split = 'val'
), pairs AS (
  SELECT q.listing_id AS query_id, c.listing_id AS candidate_id,
         2 * 3959 * asin(least(1, sqrt(pow(sin((radians(c.latitude) - radians(q.latitude)) / 2), 2)
           + cos(radians(q.latitude)) * cos(radians(c.latitude))
             * pow(sin((radians(c.longitude) - radians(q.longitude)) / 2), 2)))) AS miles,
         CASE WHEN q.s = 0 THEN 0.2 ELSE abs(q.p_size_capacity) / q.s END AS w1,
         CASE WHEN q.s = 0 THEN 0.2 ELSE abs(q.p_quality) / q.s END AS w2,
         CASE WHEN q.s = 0 THEN 0.2 ELSE abs(q.p_amenities) / q.s END AS w3,
         CASE WHEN q.s = 0 THEN 0.2 ELSE abs(q.p_description) / q.s END AS w4,
         CASE WHEN q.s = 0 THEN 0.2 ELSE abs(q.p_seasonality) / q.s END AS w5,
         list_distance(q.h_size_capacity, c.h_size_capacity) AS d1,
         list_distance(q.h_quality, c.h_quality) AS d2,
         CASE WHEN list_dot_product(q.h_amenities, q.h_amenities) > 0 AND list_dot_product(c.h_amenities, c.h_amenities) > 0
              THEN 1 - list_dot_product(q.h_amenities, c.h_amenities)
                       / (sqrt(list_dot_product(q.h_amenities, q.h_amenities)) * sqrt(list_dot_product(c.h_amenities, c.h_amenities))) END AS d3,
         CASE WHEN list_dot_product(q.h_description, q.h_description) > 0 AND list_dot_product(c.h_description, c.h_description) > 0
              THEN 1 - list_dot_product(q.h_description, c.h_description)
                       / (sqrt(list_dot_product(q.h_description, q.h_description)) * sqrt(list_dot_product(c.h_description, c.h_description))) END AS d4,
         list_distance(q.h_seasonality, c.h_seasonality) AS d5
  FROM q JOIN cat c ON c.listing_id <> q.listing_id
), near AS (SELECT * FROM pairs WHERE miles > 0 AND miles <= 2),
scored AS (
  SELECT query_id, candidate_id, miles,
         w1 * (d1 - min(d1) OVER w) / (max(d1) OVER w - min(d1) OVER w + 1e-6)
       + w2 * (d2 - min(d2) OVER w) / (max(d2) OVER w - min(d2) OVER w + 1e-6)
       + w3 * (d3 - min(d3) OVER w) / (max(d3) OVER w - min(d3) OVER w + 1e-6)
       + w4 * (d4 - min(d4) OVER w) / (max(d4) OVER w - min(d4) OVER w + 1e-6)
       + w5 * (d5 - min(d5) OVER w) / (max(d5) OVER w - min(d5) OVER w + 1e-6) AS score
  FROM near WINDOW w AS (PARTITION BY query_id)
), ranked AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score ASC NULLS LAST, candidate_id) AS INTEGER) AS rank,
         candidate_id, miles, score
  FROM scored
), found AS (SELECT * FROM ranked WHERE rank <= 5),
shown AS (
  SELECT s.listing_id, s.neighbourhood_cleansed, s.room_type, '$' || format('{:.2f}', s.predicted_price) AS price_text,
         format('{:.2f}', (exp(s.p_size_capacity) - 1) * 100) || '%' AS impact_size_capacity,
         format('{:.2f}', (exp(s.p_quality) - 1) * 100) || '%' AS impact_quality,
         format('{:.2f}', (exp(s.p_amenities) - 1) * 100) || '%' AS impact_amenities,
         format('{:.2f}', (exp(s.p_description) - 1) * 100) || '%' AS impact_description,
         format('{:.2f}', (exp(s.p_seasonality) - 1) * 100) || '%' AS impact_seasonality
  FROM listing_scores s JOIN listing_vectors v ON v.listing_id = s.listing_id AND v.model_name = s.model_name
  WHERE s.model_name = 'additive_axes' AND s.month = 7
), rows AS (
  SELECT listing_id AS query_id, 0 AS position, 'Query' AS label, listing_id FROM cat WHERE split = 'val'
  UNION ALL
  SELECT query_id, rank, '#' || CAST(rank AS VARCHAR), candidate_id FROM found
)
SELECT r.query_id, CAST(r.position AS INTEGER) AS position, r.label, r.listing_id, s.neighbourhood_cleansed, s.room_type,
       s.price_text, s.impact_size_capacity, s.impact_quality, s.impact_amenities, s.impact_description,
       s.impact_seasonality
FROM rows r JOIN shown s ON s.listing_id = r.listing_id
