-- Mean seasonal multiplier per month of the additive model.
SELECT month, CAST(count(*) AS BIGINT) AS n, avg(exp(p_seasonality)) AS mean_multiplier
FROM listing_scores WHERE model_name = 'additive_axes' GROUP BY month
