WITH ranges AS (
    SELECT table_name, column_name, count(*) AS n_rows,
           min(nullif(value, 'NaN')) AS low, max(nullif(value, 'NaN')) AS high
    FROM {{source_numbers}}
    GROUP BY ALL
), typed AS (
    SELECT ranges.*, replace(lower(data_type), 'integer', 'int') AS old_type,
           CASE WHEN low IS NULL THEN old_type
                WHEN old_type = 'double'
                    THEN if(greatest(-low, high) < 3.4028234663852886e38, 'float', 'double')
                WHEN low > -128 AND high < 127 THEN 'tinyint'
                WHEN low > -32768 AND high < 32767 THEN 'smallint'
                WHEN low > -2147483648 AND high < 2147483647 THEN 'int'
                ELSE 'bigint' END AS new_type
    FROM ranges JOIN information_schema.columns USING (table_name, column_name)
), widths(name, bytes) AS (
    VALUES ('tinyint', 1), ('smallint', 2), ('int', 4), ('bigint', 8), ('float', 4), ('double', 8)
)
SELECT table_name, column_name, old_type, new_type, low AS min_value, high AS max_value,
       n_rows * was.bytes AS bytes_before, n_rows * becomes.bytes AS bytes_after,
       100 * sum(was.bytes - becomes.bytes) OVER own / sum(was.bytes) OVER own AS table_saved_pct
FROM typed JOIN widths was ON was.name = old_type JOIN widths becomes ON becomes.name = new_type
WINDOW own AS (PARTITION BY table_name)
