SELECT file_name, line_no, ts FROM logged_lines WHERE line_class <> 'directive'
