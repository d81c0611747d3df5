-- Typed fields of every snapshot row. Amenities are lists in double or in single quotes; other text holds none.
WITH r AS (
  SELECT *, CASE WHEN amenities LIKE '[''%' THEN replace(amenities, '''', '"') ELSE amenities END AS amen_json
  FROM listing_snapshots
)
SELECT id, scrape_id,
       TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price,
       TRY_CAST(replace(host_response_rate, '%', '') AS DOUBLE) / 100 AS host_response_rate,
       TRY_CAST(replace(host_acceptance_rate, '%', '') AS DOUBLE) / 100 AS host_acceptance_rate,
       CAST(CASE host_is_superhost WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS INTEGER) AS host_is_superhost,
       CAST(CASE instant_bookable WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS INTEGER) AS instant_bookable,
       CASE WHEN bathrooms_text IS NULL THEN NULL WHEN lower(bathrooms_text) LIKE '%half%' THEN 0.5
            ELSE TRY_CAST(regexp_extract(bathrooms_text, '(\d+\.?\d*)', 1) AS DOUBLE) END AS bathrooms_numeric,
       CASE WHEN bathrooms_text IS NULL THEN NULL WHEN lower(bathrooms_text) LIKE '%shared%' THEN 'shared'
            ELSE 'private' END AS bathrooms_type,
       CAST(try_strptime(last_scraped, '%Y-%m-%d') AS DATE) AS snapshot_date,
       CAST(month(try_strptime(last_scraped, '%Y-%m-%d')) AS INTEGER) AS month,
       CASE WHEN json_valid(amen_json) AND json_type(amen_json) = 'ARRAY'
            THEN array_to_string(list_sort(list_transform(CAST(json_extract_string(amen_json, '$[*]') AS VARCHAR[]), lambda x: lower(x))), ', ')
            ELSE '' END AS amenities,
       coalesce(regexp_replace(regexp_replace(replace(regexp_replace(regexp_replace(description, '[^\x00-\x7F]+', '', 'g'),
                '<[^\n]*?>', ' ', 'g'), chr(10), ' '), '^[ \t\n\x0B\f\r\x1C-\x1F]+', '', 'g'),
                '[ \t\n\x0B\f\r\x1C-\x1F]+$', '', 'g'), '') AS description
FROM r
