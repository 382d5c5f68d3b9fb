SELECT file_name,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'no_header') AS n_no_header,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'bad_number') AS n_bad_number,
       count(*) FILTER (status = 'no_key') AS n_no_key,
       count(DISTINCT sk_id_curr) AS n_applicants, coalesce(sum(amt_credit), 0) AS amt_credit_sum
FROM {{ingest_application_csv}}
GROUP BY file_name
