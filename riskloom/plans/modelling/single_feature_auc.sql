-- The rank-sum form of the ROC AUC.
WITH ranked AS (
    SELECT feature, CASE WHEN value IS NOT NULL THEN target END AS label,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM {{feature_values}}
    WHERE is_train
    WINDOW rising AS (PARTITION BY feature ORDER BY value NULLS LAST)
)
SELECT feature, count(label) AS n_values, count(*) FILTER (label = 1) AS positives,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc_roc
FROM ranked
GROUP BY feature
