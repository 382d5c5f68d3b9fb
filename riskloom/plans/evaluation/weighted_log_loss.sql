WITH weighted AS (
    SELECT *, (sum(1 - label) OVER own - sum(1 - label) OVER own_fold)
                  / (sum(label) OVER own - sum(label) OVER own_fold + 1e-5) AS pos_weight
    FROM {{labelled_calls}}
    WINDOW own AS (PARTITION BY model), own_fold AS (PARTITION BY model, fold)
)
SELECT model, fold, count(*) AS n_rows, pos_weight,
       avg(CASE WHEN label = 1 THEN -pos_weight * ln(greatest(score, 1e-15))
                ELSE -ln(greatest(1 - score, 1e-15)) END) AS loss
FROM weighted
GROUP BY model, fold, pos_weight
