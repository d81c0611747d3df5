-- Nightly rates and availability per listing and month, each night as its latest scrape published it.
WITH published AS (
  SELECT listing_id, scrape_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS night, available,
         TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS rate
  FROM listing_calendar
), nights AS (
  SELECT * FROM published WHERE night IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id, night ORDER BY scrape_id DESC) = 1
)
SELECT listing_id, CAST(date_trunc('month', night) AS DATE) AS date,
       CAST(count(*) FILTER (available = 't') AS BIGINT) AS vacant_days,
       CAST(count(*) FILTER (available = 'f') AS BIGINT) AS reserved_days,
       count(*) FILTER (available = 'f') / nullif(count(*) FILTER (available IN ('t', 'f')), 0) AS occupancy,
       avg(rate) FILTER (rate > 0) AS rate_avg, avg(rate) FILTER (rate > 0 AND available = 'f') AS booked_rate_avg
FROM nights GROUP BY ALL
