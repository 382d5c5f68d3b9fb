-- Each data line's cell under each name of its header, also as a whole and as a decimal number.
WITH lines AS {{split_lines}}, names AS (
    SELECT file_name, raw_line AS header, len(fields) AS width,
           lower(unnest(fields)) AS column_name, generate_subscripts(fields, 1) AS place
    FROM lines WHERE line_no = 1
), first_names AS (
    SELECT file_name, header, width, column_name, min(place) AS place FROM names GROUP BY ALL
), data AS (
    SELECT * FROM lines WHERE line_no <> 1 AND raw_line <> ''
)
SELECT file_name, column_name, line_id, coalesce(len(fields) <= width, false) AS well_formed,
       raw_line = header AS repeats_header, cells[place] AS cell,
       CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *')
            THEN try_cast(cell AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
FROM first_names LEFT JOIN data USING (file_name)
