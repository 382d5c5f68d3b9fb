SELECT table_name, sk_id_curr, column_name, coalesce(value, 'nan') AS level, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, sk_id_curr, column_name) AS share
FROM {{source_texts}}
WHERE sk_id_curr IS NOT NULL AND NOT starts_with(table_name, 'application')
GROUP BY table_name, sk_id_curr, column_name, level
