-- Each line's fields, null if it misuses quotes, and its cells, in which missing values are null.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') THEN [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM application_lines
)
SELECT *, [
    if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A', '<NA>'),
       NULL, field)
    FOR field IN fields] AS cells
FROM split
