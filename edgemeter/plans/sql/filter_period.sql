SELECT file_name, line_no, line, ts FROM logged_lines WHERE in_month
