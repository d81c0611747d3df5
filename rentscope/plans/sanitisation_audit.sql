-- Tags, non-ASCII characters, line breaks and empty values in name and description.
WITH long AS (
  SELECT 'name' AS c, name AS v FROM listing_snapshots UNION ALL
  SELECT 'description', description FROM listing_snapshots
)
SELECT c AS "column",
       CAST(count_if(regexp_matches(v, '<[^\n]*>')) AS BIGINT) AS with_tag,
       CAST(count_if(regexp_matches(v, '[^\x00-\x7F]')) AS BIGINT) AS with_non_ascii,
       CAST(count_if(regexp_matches(v, '[\n\r]')) AS BIGINT) AS with_newline,
       CAST(count_if(v = '') AS BIGINT) AS empty
FROM long GROUP BY c
