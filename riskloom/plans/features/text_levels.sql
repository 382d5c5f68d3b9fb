-- The levels of every text column, with both application tables taken as one.
WITH texts AS (
    SELECT regexp_replace(table_name, '_(train|test)$', '') AS table_name, column_name,
           column_order, value
    FROM {{source_texts}}
), counted AS (
    SELECT table_name, column_name, column_order, coalesce(value, 'nan') AS level, 1 AS n FROM texts
    UNION ALL
    SELECT DISTINCT table_name, column_name, column_order, 'nan', 0 FROM texts
)
SELECT table_name, column_name, level, column_name || '_' || level AS indicator,
       sum(n)::BIGINT AS n_rows,
       row_number() OVER (PARTITION BY table_name ORDER BY column_order, level = 'nan', level)
           AS place
FROM counted
GROUP BY table_name, column_name, column_order, level
