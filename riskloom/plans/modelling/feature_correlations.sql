WITH varying AS (
    SELECT feature, list(value ORDER BY sk_id_curr) AS centred
    FROM {{prepare_model_matrix}}
    WHERE is_train
    GROUP BY feature
    HAVING min(value) < max(value)
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       list_cosine_similarity(a.centred, b.centred) AS correlation
FROM varying a JOIN varying b ON a.feature < b.feature
