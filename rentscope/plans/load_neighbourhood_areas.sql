-- One row per area polygon with its name, group, point count and bounding box.
WITH f AS (SELECT city, unnest(features) AS f FROM neighbourhood_areas)
SELECT city, coalesce(f.properties.neighbourhood, f.properties.AREA_NAME) AS area_name,
       f.properties.neighbourhood_group AS area_group,
       CAST(len(f.geometry.coordinates[1]) AS INTEGER) AS n_points,
       list_min(list_transform(f.geometry.coordinates[1], lambda p: p[1])) AS min_lon,
       list_max(list_transform(f.geometry.coordinates[1], lambda p: p[1])) AS max_lon,
       list_min(list_transform(f.geometry.coordinates[1], lambda p: p[2])) AS min_lat,
       list_max(list_transform(f.geometry.coordinates[1], lambda p: p[2])) AS max_lat
FROM f
