WITH levels AS (
    SELECT list(level) AS statuses FROM {{category_vocabulary}} WHERE table_name = 'bureau_balance'
), reports AS (
    SELECT sk_id_bureau, status, unnest((FROM levels)) AS level FROM bureau_balance
), per_credit AS (
    SELECT sk_id_bureau, level, avg((coalesce(status, 'nan') = level)::INT) AS share
    FROM reports GROUP BY sk_id_bureau, level
), credits AS (
    SELECT sk_id_curr, sk_id_bureau, unnest((FROM levels)) AS level FROM bureau
)
SELECT sk_id_curr, level, avg(share) AS share
FROM credits LEFT JOIN per_credit USING (sk_id_bureau, level)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, level
