WITH held AS (
    SELECT DISTINCT table_name, column_name, coalesce(value, 'nan') AS level, sk_id_curr
    FROM {{source_texts}}
    WHERE table_name <> 'application_test'
)
SELECT table_name, column_name, level, count(*) AS applicants, sum(target)::BIGINT AS defaults,
       avg(target) AS default_rate,
       avg(target) / nullif((SELECT avg(target) FROM application_train), 0) AS lift
FROM held JOIN application_train USING (sk_id_curr)
GROUP BY table_name, column_name, level
