SELECT domain, region, bytes_out, request_count FROM month_usage
