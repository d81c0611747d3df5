-- Polygons that hold each listing's newest place (first ring less later rings, lines included), and whether the stated one is among them.
WITH newest AS (
  SELECT id, city, neighbourhood_cleansed, latitude AS y, longitude AS x FROM listing_snapshots
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), feats AS (
  SELECT city, unnest(features) AS f FROM neighbourhood_areas
), areas AS (
  SELECT row_number() OVER () AS area, city, coalesce(f.properties.neighbourhood, f.properties.AREA_NAME) AS name,
         f.geometry.coordinates AS rings FROM feats
), rings AS (
  SELECT area, city, name, unnest(rings) AS ring, generate_subscripts(rings, 1) AS r FROM areas WHERE name IS NOT NULL
), lines AS (
  SELECT area, city, name, r, ring[i] AS p, ring[i % len(ring) + 1] AS q
  FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM rings)
), hits AS (
  SELECT id, area, name, r,
         count(*) FILTER ((p[2] > y) <> (q[2] > y) AND x < p[1] + (y - p[2]) * (q[1] - p[1]) / (q[2] - p[2])) % 2 = 1 AS inside,
         bool_or((q[1] - p[1]) * (y - p[2]) = (x - p[1]) * (q[2] - p[2]) AND y BETWEEN least(p[2], q[2]) AND greatest(p[2], q[2])
                 AND x BETWEEN least(p[1], q[1]) AND greatest(p[1], q[1])) AS touches
  FROM newest JOIN lines USING (city) GROUP BY ALL
), held AS (
  SELECT id, name FROM hits GROUP BY id, area, name
  HAVING bool_or(r = 1 AND (inside OR touches)) AND NOT bool_or(r > 1 AND inside AND NOT touches)
), found AS (
  SELECT id, list(DISTINCT name ORDER BY name) AS areas FROM held GROUP BY id
)
SELECT id, city, neighbourhood_cleansed, coalesce(areas, []) AS areas, list_contains(areas, neighbourhood_cleansed) AS agrees
FROM newest LEFT JOIN found USING (id)
