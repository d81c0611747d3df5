-- Revenue, occupancy and revenue per night of each listing in the twelve months and the 90 days before 2025-05-01.
WITH nights AS (
  SELECT listing_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS night, available,
         TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS published
  FROM listing_calendar WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id, night ORDER BY scrape_id DESC) = 1
), rated AS (
  SELECT listing_id, night, available, CASE WHEN published > 0 THEN published END AS rate, night >= DATE '2025-01-31' AS late
  FROM nights WHERE night >= DATE '2024-05-01' AND night < DATE '2025-05-01'
), t AS (
  SELECT listing_id, sum(rate) FILTER (available = 'f') AS earned, avg(rate) AS rate,
         count(*) FILTER (available = 'f') AS taken, count(*) FILTER (available = 't') AS free,
         sum(rate) FILTER (late AND available = 'f') AS earned90, avg(rate) FILTER (late) AS rate90,
         count(*) FILTER (late AND available = 'f') AS taken90, count(*) FILTER (late AND available = 't') AS free90
  FROM rated GROUP BY listing_id
), r AS (
  SELECT *, CASE taken WHEN 0 THEN 0 ELSE earned END AS revenue, CASE taken90 WHEN 0 THEN 0 ELSE earned90 END AS revenue90 FROM t
)
SELECT listing_id,
       revenue AS ttm_revenue, rate AS ttm_avg_rate, taken / nullif(taken + free, 0) AS ttm_occupancy,
       revenue / nullif(taken + free, 0) AS ttm_revpar,
       taken AS ttm_reserved_days, free AS ttm_available_days, taken + free AS ttm_total_days,
       revenue90 AS l90d_revenue, rate90 AS l90d_avg_rate, taken90 / nullif(taken90 + free90, 0) AS l90d_occupancy,
       revenue90 / nullif(taken90 + free90, 0) AS l90d_revpar,
       taken90 AS l90d_reserved_days, free90 AS l90d_available_days, taken90 + free90 AS l90d_total_days
FROM r
