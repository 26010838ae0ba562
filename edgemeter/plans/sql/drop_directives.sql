SELECT file_name, line_no, line FROM logged_lines WHERE line_class <> 'directive'
