SELECT file_name, line_no, line_class AS reason, line
FROM logged_lines
WHERE line_class IN ('blank_line', 'bad_timestamp')
   OR (in_month AND line_class IN ('short_row', 'no_domain', 'bad_bytes'))
