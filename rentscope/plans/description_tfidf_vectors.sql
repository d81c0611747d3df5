-- TF-IDF weights of description terms per listing, unit length.
WITH docs AS (
  SELECT id AS listing_id, description AS doc FROM (
    SELECT id, description, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC) AS rn
    FROM listing_snapshots WHERE description IS NOT NULL) WHERE rn = 1
), n AS (SELECT count(*) AS n FROM docs),
terms AS (SELECT listing_id, lower(unnest(regexp_extract_all(doc, '[\p{L}\p{N}]+'))) AS token FROM docs),
tf AS (SELECT listing_id, token, count(*) AS tf FROM terms GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
w AS (
  SELECT tf.listing_id, tf.token, tf.tf * ln((n.n + 1) / (df.df + 1)) AS raw_weight
  FROM tf JOIN df USING (token) CROSS JOIN n
), p AS (SELECT * FROM w WHERE raw_weight > 0),
norms AS (SELECT listing_id, sqrt(sum(raw_weight * raw_weight)) AS norm FROM p GROUP BY listing_id)
SELECT p.listing_id, p.token, p.raw_weight / norms.norm AS weight FROM p JOIN norms USING (listing_id)
