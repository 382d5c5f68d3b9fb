WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(label) OVER falling AS prec,
           sum(label) OVER falling / nullif(sum(label) OVER (PARTITION BY model), 0) AS recall
    FROM {{labelled_calls}}
    WINDOW rising AS (PARTITION BY model ORDER BY score),
           falling AS (PARTITION BY model ORDER BY score DESC)
), judged AS (
    SELECT *, 2 * (prec * recall) / (prec + recall + 1e-10) AS f1 FROM ranked
)
SELECT model, count(*) AS n_rows, sum(label)::BIGINT AS positives,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc_roc,
       avg(prec) FILTER (label = 1) AS pr_auc, max(f1) AS f1_score,
       first(score ORDER BY f1 DESC, score) FILTER (f1 IS NOT NULL) AS optimal_threshold,
       avg((score - label) ** 2) AS brier_score
FROM judged
GROUP BY model
