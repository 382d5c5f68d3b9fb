WITH calls AS (
    SELECT *, coalesce(score BETWEEN 0 AND 1 AND NOT isnan(score), false) AS scored,
           scored AND label IN (0, 1) AS labelled
    FROM scorecard_log WHERE scored_at IS NOT NULL
)
SELECT model, scored_at::DATE AS score_date, count(*) AS n_calls,
       count(*) FILTER (NOT scored) AS n_failed, count(*) FILTER (labelled) AS n_labelled,
       avg(score) FILTER (scored) AS mean_score, avg(label) FILTER (labelled) AS default_rate,
       avg((score - label) ** 2) FILTER (labelled) AS brier_score
FROM calls
GROUP BY model, score_date
