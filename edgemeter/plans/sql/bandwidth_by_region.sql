SELECT domain, region, bytes_out FROM month_usage
