WITH segments AS (
    SELECT model, column_name, coalesce(value, 'nan') AS level, label, score
    FROM {{labelled_calls}} JOIN {{source_texts}} USING (sk_id_curr)
    WHERE table_name = 'application_train'
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM segments
    WINDOW rising AS (PARTITION BY model, column_name, level ORDER BY score)
)
SELECT model, column_name, level, count(*) AS n_rows, sum(label)::BIGINT AS positives,
       avg(score) AS mean_score,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc_roc,
       avg((score - label) ** 2) AS brier_score
FROM ranked
GROUP BY model, column_name, level
