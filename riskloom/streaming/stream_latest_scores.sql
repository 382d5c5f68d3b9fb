SELECT model, sk_id_curr, fold, label, score, scored_at
FROM scorecard_log
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
QUALIFY row_number() OVER (
    PARTITION BY model, sk_id_curr
    ORDER BY scored_at DESC NULLS LAST, score DESC, label DESC NULLS LAST, fold DESC) = 1
