WITH parsed AS (
    SELECT line_id, bool_and(well_formed) AS well_formed,
           bool_or(cell IS NOT NULL AND CASE
               WHEN column_name IN ('sk_id_curr', 'target', 'days_employed') THEN whole IS NULL
               WHEN column_name IN ('amt_income_total', 'amt_credit', 'amt_annuity',
                                    'cnt_fam_members') THEN number IS NULL END) AS unreadable,
           max(whole) FILTER (column_name = 'sk_id_curr') AS sk_id_curr,
           max(whole) FILTER (column_name = 'target') AS target,
           max(cell) FILTER (column_name = 'name_contract_type') AS name_contract_type,
           max(number) FILTER (column_name = 'amt_income_total') AS amt_income_total,
           max(number) FILTER (column_name = 'amt_credit') AS amt_credit,
           max(number) FILTER (column_name = 'amt_annuity') AS amt_annuity,
           max(number) FILTER (column_name = 'cnt_fam_members') AS cnt_fam_members,
           max(whole) FILTER (column_name = 'days_employed') AS days_employed,
           max(cell) FILTER (column_name = 'organization_type') AS organization_type,
           max(cell) FILTER (column_name = 'remark') AS remark
    FROM {{named_cells}}
    GROUP BY line_id
), judged AS (
    SELECT line_id, file_name,
           CASE WHEN file_name NOT IN (SELECT file_name FROM application_lines WHERE line_no = 1)
                    THEN 'no_header'
                WHEN well_formed IS NOT TRUE THEN 'malformed'
                WHEN unreadable THEN 'bad_number'
                WHEN sk_id_curr IS NULL THEN 'no_key'
                ELSE 'ok' END AS status
    FROM application_lines LEFT JOIN parsed USING (line_id)
    WHERE line_no <> 1 AND raw_line <> ''
)
SELECT judged.*, parsed.* EXCLUDE (line_id, well_formed, unreadable)
FROM judged LEFT JOIN parsed ON parsed.line_id = judged.line_id AND status = 'ok'
