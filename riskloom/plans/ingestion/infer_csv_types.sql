WITH cells AS (
    SELECT *, well_formed AND NOT repeats_header AS used FROM {{named_cells}}
), counted AS (
    SELECT file_name, column_name, count(cell) FILTER (used) AS n_values,
           count(*) FILTER (used AND cell IS NULL) AS n_missing,
           count(whole) FILTER (used) AS n_whole, count(number) FILTER (used) AS n_numeric
    FROM cells GROUP BY file_name, column_name
)
SELECT file_name, column_name, n_values, n_missing,
       CASE WHEN n_numeric < n_values THEN 'string'
            WHEN n_whole = n_values AND n_values > 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       CASE WHEN sum(n_values - n_numeric) OVER alike > 0 THEN 'string'
            WHEN sum(n_values - n_whole) OVER alike = 0 AND sum(n_values) OVER alike > 0
                THEN 'bigint'
            ELSE 'double' END AS merged_type
FROM counted
WINDOW alike AS (PARTITION BY column_name)
