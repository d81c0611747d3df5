-- The cleaned listing-month panel. Amenities are lists in double or in single quotes; other text holds none.
WITH d AS (SELECT DISTINCT * FROM listing_snapshots),
p AS (
  SELECT *, CAST(month(try_strptime(last_scraped, '%Y-%m-%d')) AS INTEGER) AS month,
         TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price_num
  FROM d
), p2 AS (
  SELECT *, CASE WHEN accommodates <> 0 THEN price_num / accommodates END AS price_per_person
  FROM p WHERE price_num IS NOT NULL
), b AS (
  SELECT city, quantile_cont(price_per_person, 0.05) AS lo, quantile_cont(price_per_person, 0.95) AS hi
  FROM p2 WHERE price_per_person IS NOT NULL GROUP BY city
), t AS (
  SELECT p2.* FROM p2 JOIN b USING (city) WHERE price_per_person BETWEEN lo AND hi
), months AS (SELECT city, count(DISTINCT month) AS n_months FROM t GROUP BY city),
f AS (
  SELECT *, CAST(CASE host_is_superhost WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS INTEGER) AS superhost
  FROM t WHERE id IN (SELECT listing_id FROM guest_reviews)
), c AS (
  SELECT * FROM f WHERE id IS NOT NULL AND host_id IS NOT NULL AND city IS NOT NULL AND name IS NOT NULL
    AND description IS NOT NULL AND superhost IS NOT NULL AND neighbourhood_cleansed IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND property_type IS NOT NULL AND room_type IS NOT NULL
    AND accommodates IS NOT NULL AND bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND beds IS NOT NULL
    AND amenities IS NOT NULL AND minimum_nights IS NOT NULL AND review_scores_rating IS NOT NULL
    AND review_scores_accuracy IS NOT NULL AND review_scores_cleanliness IS NOT NULL
    AND review_scores_checkin IS NOT NULL AND review_scores_communication IS NOT NULL
    AND review_scores_location IS NOT NULL AND review_scores_value IS NOT NULL AND price_num IS NOT NULL
    AND month IS NOT NULL AND price_per_person IS NOT NULL
), g AS (
  SELECT c.*, count(*) OVER (PARTITION BY id) AS n_rows, m.n_months FROM c JOIN months m USING (city)
), k AS (SELECT * FROM g WHERE n_months <= 4 OR n_rows >= 8),
tot AS (SELECT listing_id, count(DISTINCT id) AS total_reviews FROM guest_reviews GROUP BY listing_id),
cleaned AS (
  SELECT k.*, tot.total_reviews,
         coalesce(regexp_replace(regexp_replace(replace(regexp_replace(regexp_replace(k.name, '[^\x00-\x7F]+', '', 'g'),
                '<[^\n]*?>', ' ', 'g'), chr(10), ' '), '^[ \t\n\x0B\f\r\x1C-\x1F]+', '', 'g'),
                '[ \t\n\x0B\f\r\x1C-\x1F]+$', '', 'g'), '') AS name_clean,
         coalesce(regexp_replace(regexp_replace(replace(regexp_replace(regexp_replace(k.description, '[^\x00-\x7F]+', '', 'g'),
                '<[^\n]*?>', ' ', 'g'), chr(10), ' '), '^[ \t\n\x0B\f\r\x1C-\x1F]+', '', 'g'),
                '[ \t\n\x0B\f\r\x1C-\x1F]+$', '', 'g'), '') AS description_clean,
         CASE WHEN k.amenities LIKE '[''%' THEN replace(k.amenities, '''', '"') ELSE k.amenities END AS amen_json
  FROM k LEFT JOIN tot ON tot.listing_id = k.id
), listed AS (
  SELECT *, CASE WHEN json_valid(amen_json) AND json_type(amen_json) = 'ARRAY'
                 THEN array_to_string(list_sort(list_transform(CAST(json_extract_string(amen_json, '$[*]') AS VARCHAR[]), lambda x: lower(x))), ', ')
                 ELSE '' END AS amen_list
  FROM cleaned
), out AS (
  SELECT *, regexp_replace(regexp_replace(replace(regexp_replace(regexp_replace(amen_list, '[^\x00-\x7F]+', '', 'g'),
                '<[^\n]*?>', ' ', 'g'), chr(10), ' '), '^[ \t\n\x0B\f\r\x1C-\x1F]+', '', 'g'),
                '[ \t\n\x0B\f\r\x1C-\x1F]+$', '', 'g') AS amen_clean
  FROM listed
)
SELECT id, host_id, city, name_clean AS name, description_clean AS description, superhost AS host_is_superhost,
       neighbourhood_cleansed, latitude, longitude, property_type, room_type, accommodates, bathrooms,
       CAST(trunc(bedrooms) AS INTEGER) AS bedrooms, CAST(trunc(beds) AS INTEGER) AS beds, amen_clean AS amenities,
       minimum_nights, review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin,
       review_scores_communication, review_scores_location, review_scores_value, price_num AS price, month,
       price_per_person, ln(1 + price_num) AS log_price, ln(1 + price_per_person) AS log_price_per_person,
       CAST(total_reviews AS BIGINT) AS total_reviews
FROM out WHERE description_clean <> '' AND amen_clean <> ''
