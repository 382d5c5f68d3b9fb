WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(label) OVER (PARTITION BY model, fold ORDER BY score DESC) AS prec
    FROM {{labelled_calls}}
    WINDOW rising AS (PARTITION BY model, fold ORDER BY score)
), pooled AS (
    SELECT model, auc_roc AS pooled_auc_roc FROM {{evaluate_predictions}}
)
SELECT model, fold, count(*) AS n_rows, sum(label)::BIGINT AS positives,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc_roc,
       avg(prec) FILTER (label = 1) AS pr_auc, avg((score - label) ** 2) AS brier_score,
       pooled_auc_roc
FROM ranked JOIN pooled USING (model)
GROUP BY model, fold, pooled_auc_roc
