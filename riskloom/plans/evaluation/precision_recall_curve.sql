WITH points AS (
    SELECT DISTINCT model, score AS threshold, (sum(label) OVER falling)::BIGINT AS tp,
           (sum(1 - label) OVER falling)::BIGINT AS fp
    FROM {{labelled_calls}}
    WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
)
SELECT *, tp / (tp + fp) AS "precision", tp / nullif(max(tp) OVER own, 0) AS recall,
       fp / nullif(max(fp) OVER own, 0) AS false_positive_rate
FROM points
WINDOW own AS (PARTITION BY model)
