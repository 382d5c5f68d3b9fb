-- A row's mid-rank among all rows, less its mid-rank among those of its own label, counts the rows
-- of the other label below it, ties counting half.
WITH best AS (
    SELECT model, sk_id_curr, target, max(score) AS score
    FROM scorecard_log JOIN application_train USING (sk_id_curr)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
    GROUP BY ALL
), sides AS (
    SELECT a.model AS model_a, b.model AS model_b, sk_id_curr, target,
           unnest(['a', 'b']) AS side, unnest([a.score, b.score]) AS score
    FROM best a JOIN best b USING (sk_id_curr, target)
    WHERE a.model < b.model
), ranked AS (
    SELECT *, (rank() OVER everyone + count(*) OVER everyone) / 2 AS mid_rank,
           (rank() OVER alike + count(*) OVER alike) / 2 AS own_mid_rank,
           count(*) OVER (PARTITION BY model_a, model_b, side)
               - count(*) OVER (PARTITION BY model_a, model_b, side, target) AS n_others,
           (mid_rank - own_mid_rank) / nullif(n_others, 0) AS below
    FROM sides
    WINDOW everyone AS (PARTITION BY model_a, model_b, side ORDER BY score),
           alike AS (PARTITION BY model_a, model_b, side, target ORDER BY score)
), placed AS (
    SELECT model_a, model_b, target, max(below) FILTER (side = 'a') AS a,
           max(below) FILTER (side = 'b') AS b
    FROM ranked GROUP BY model_a, model_b, sk_id_curr, target
)
SELECT model_a, model_b, count(*) FILTER (target = 1) AS positives,
       count(*) FILTER (target = 0) AS negatives,
       avg(a) FILTER (target = 1) AS auc_a, avg(b) FILTER (target = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (target = 1) / positives
            + var_samp(a - b) FILTER (target = 0) / negatives) AS std_error
FROM placed
GROUP BY model_a, model_b
