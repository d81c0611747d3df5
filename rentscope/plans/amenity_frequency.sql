-- Listings offering each amenity in their latest snapshot. Amenities are lists in double or in single quotes; other text holds none.
WITH latest AS (
  SELECT id, amenities FROM (
    SELECT id, amenities, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) AS rn
    FROM listing_snapshots) WHERE rn = 1
), j AS (
  SELECT id, CASE WHEN amenities LIKE '[''%' THEN replace(amenities, '''', '"') ELSE amenities END AS a FROM latest
), items AS (
  SELECT DISTINCT id, lower(trim(unnest(CAST(json_extract_string(a, '$[*]') AS VARCHAR[])))) AS amenity
  FROM j WHERE json_valid(a) AND json_type(a) = 'ARRAY'
)
SELECT amenity, CAST(count(*) AS BIGINT) AS n_listings, count(*) / (SELECT count(*) FROM latest) AS share
FROM items WHERE amenity IS NOT NULL GROUP BY amenity
