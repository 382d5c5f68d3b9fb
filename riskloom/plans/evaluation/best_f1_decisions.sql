WITH decided AS (
    SELECT model, optimal_threshold AS threshold, score >= optimal_threshold AS flagged,
           CASE WHEN label IN (0, 1) THEN label END AS outcome
    FROM scorecard_log JOIN {{evaluate_predictions}} USING (model)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND positives > 0
)
SELECT model, threshold,
       count(*) FILTER (flagged AND outcome = 1) AS tp,
       count(*) FILTER (flagged AND outcome = 0) AS fp,
       count(*) FILTER (NOT flagged AND outcome = 1) AS fn,
       count(*) FILTER (NOT flagged AND outcome = 0) AS tn,
       count(*) FILTER (flagged AND outcome IS NULL) AS unlabelled_flagged,
       count(*) FILTER (NOT flagged AND outcome IS NULL) AS unlabelled_passed
FROM decided
GROUP BY model, threshold
