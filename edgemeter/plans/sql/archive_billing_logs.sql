SELECT ts::DATE AS log_date,
       array_to_string([if(i IN (3, 9, 10, 11), '-', field) FOR field, i IN f[1:12]], chr(9)) AS line
FROM logged_lines
WHERE line_class IN ('request', 'short_row', 'no_domain', 'bad_bytes')
