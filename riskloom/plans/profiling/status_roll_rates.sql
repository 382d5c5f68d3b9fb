WITH months AS (
    SELECT sk_id_bureau, months_balance, coalesce(status, 'nan') AS from_status
    FROM bureau_balance
    WHERE sk_id_bureau IS NOT NULL AND months_balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_bureau, months_balance
        ORDER BY status IN ('1', '2', '3', '4', '5') DESC NULLS LAST, status DESC) = 1
), moves AS (
    SELECT from_status, lead(from_status) OVER life AS to_status
    FROM months
    WINDOW life AS (PARTITION BY sk_id_bureau ORDER BY months_balance)
    QUALIFY lead(months_balance) OVER life = months_balance + 1
)
SELECT from_status, to_status, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS roll_rate
FROM moves
GROUP BY from_status, to_status
