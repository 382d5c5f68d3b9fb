WITH latest AS (
    SELECT model, target AS label, score
    FROM scorecard_log JOIN application_train USING (sk_id_curr)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
    QUALIFY row_number() OVER (
        PARTITION BY model, sk_id_curr ORDER BY scored_at DESC NULLS LAST, score DESC) = 1
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(label) OVER falling AS prec,
           sum(label) OVER falling / nullif(sum(label) OVER (PARTITION BY model), 0) AS recall
    FROM latest
    WINDOW rising AS (PARTITION BY model ORDER BY score),
           falling AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc_roc,
       avg(prec) FILTER (label = 1) AS pr_auc,
       max(2 * (prec * recall) / (prec + recall + 1e-10)) AS f1_score,
       avg((score - label) ** 2) AS brier_score
FROM ranked
GROUP BY model
