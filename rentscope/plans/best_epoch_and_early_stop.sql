-- Best epoch under the gap rule and the patience stop epoch per run.
WITH e AS (
  SELECT DISTINCT run_id, epoch, train_mape, val_mape,
         CASE WHEN val_mape - train_mape >= 0.04 THEN 1 ELSE 0 END AS bad
  FROM training_epochs
), w AS (
  SELECT *, sum(bad) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS streak,
            count(*) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS span
  FROM e
), best AS (
  SELECT run_id, epoch, val_mape,
         row_number() OVER (PARTITION BY run_id ORDER BY train_mape, epoch) AS rn
  FROM e WHERE bad = 0
)
SELECT r.run_id, CAST(b.epoch AS INTEGER) AS best_epoch, b.val_mape AS best_val_mape,
       CAST(min(CASE WHEN w.streak = 3 AND w.span = 3 THEN w.epoch END) AS INTEGER) AS stop_epoch
FROM (SELECT DISTINCT run_id FROM e) r
LEFT JOIN best b ON b.run_id = r.run_id AND b.rn = 1
LEFT JOIN w ON w.run_id = r.run_id
GROUP BY r.run_id, b.epoch, b.val_mape
