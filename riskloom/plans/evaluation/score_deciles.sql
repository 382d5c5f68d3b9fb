WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score DESC) - 1 AS higher,
           count(*) OVER own AS n, nullif(sum(label) OVER own, 0) AS all_positives
    FROM {{labelled_calls}}
    WINDOW own AS (PARTITION BY model)
)
SELECT model, (1 + 10 * higher // n)::INT AS decile, count(*) AS n_rows,
       sum(label)::BIGINT AS positives, min(score) AS min_score, max(score) AS max_score,
       sum(sum(label)) OVER (PARTITION BY model ORDER BY decile) / all_positives AS captured,
       avg(label) / (all_positives / n) AS lift
FROM placed
GROUP BY model, decile, n, all_positives
