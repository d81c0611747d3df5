-- Last-epoch validation MAPE of each run against the all-axes run of its city and model.
WITH last AS (
  SELECT run_id, model_name, city, excluded_axes, arg_max(val_mape, epoch) AS val_mape
  FROM training_epochs GROUP BY run_id, model_name, city, excluded_axes
), base AS (
  SELECT city, model_name, arg_min(val_mape, run_id) AS base_mape
  FROM last WHERE len(excluded_axes) = 0 GROUP BY city, model_name
), j AS (
  SELECT l.run_id, l.city, l.model_name, array_to_string(l.excluded_axes, ', ') AS excluded, l.val_mape,
         (l.val_mape - b.base_mape) * 100 AS delta_pp
  FROM last l JOIN base b ON b.city = l.city AND b.model_name = l.model_name
)
SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY delta_pp DESC, run_id) AS INTEGER) AS rank FROM j
