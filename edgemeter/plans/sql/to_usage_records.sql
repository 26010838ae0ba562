SELECT file_name, line_no, domain, region, bytes FROM usage_records WHERE in_month
